"""Text spans found by regular expressions, with positions, in DataFrame functions alone.

A span is a struct of ``start``, ``rank`` (the place of its kind in the caller's list), ``end``,
``kind`` and ``value`` (the matched text). Positions are code points and ends are exclusive, so
sorted spans stand by start and then kind.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<start:int,rank:int,end:int,kind:string,value:string>"


def find_spans(text: Column, kind: str, rank: int, pattern: str, valid: Callable[[Column], Column]) -> Column:
    """Leftmost non-overlapping matches of ``pattern`` that are ``valid``, as an array of spans.

    The texts between the matches give the positions: a match starts after all that came before.
    """
    gaps = F.split(text, pattern, -1)
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.zip_with(gaps, matches, lambda g, m: F.struct(F.length(g).alias("gap"), m.alias("value")))
    none = F.array().cast(f"array<{SPAN}>")

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + pair["gap"]
        end = start + F.length(pair["value"])
        span = F.struct(
            start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"),
            pair["value"].alias("value"),
        )
        found = F.when(valid(pair["value"]), F.array_append(state["found"], span)).otherwise(state["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    start = F.struct(F.lit(0).alias("at"), none.alias("found"))
    # The last gap has no match after it.
    return F.aggregate(F.filter(pairs, lambda p: p["value"].isNotNull()), start, step, lambda s: s["found"])


def where_present(text: Column, mark: Column, spans: Column) -> Column:
    """``spans`` for texts that pass the cheap test ``mark``; other texts hold none."""
    return F.when(mark, spans).otherwise(F.array().cast(f"array<{SPAN}>"))


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined, by start and then kind."""
    return F.array_join(
        F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
