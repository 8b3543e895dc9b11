"""Quality rules for documents, with cutoffs whose risk of rejecting good documents is bounded.

A rule rejects a document when a measure of its text (the share of symbols, of repeated lines, of
repeated word windows, ...) lies above a cutoff. Cutoffs are chosen per stratum from documents with a quality label:
of the good ones, all rules together may reject at most a share ``risk``. A share seen in a sample can
be luck, so an exact binomial test must refute the claim that the rules reject more.

The cutoffs of all rules are tightened together along one path, which is set without the documents
that test it. Further on, the path only rejects more, so the tests after a failed one fail too: the
last position that passes needs no correction for the number of positions, only for that of strata.
A stratum with too few labels to prove anything has no rule.

Everything runs in DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.common import stored, text_of

_SPACE = r"[\x20\x09-\x0D]+"
_NOT_SYMBOLS = "[^#*$%&|<>]+"

#: Shares are compared in hundredths: a cutoff of step 7 rejects documents above 0.07.
STEPS = 100


@dataclass(frozen=True)
class Risk:
    """``risk``: largest share of good documents that all rules together may reject in a stratum.
    ``error``: chance that the accepted cutoffs of any stratum break that bound."""

    risk: float = 0.02
    error: float = 0.05


def measures(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_upper``.

    Texts stay in their row: repeated word windows are found by sorting their hashes in place.
    """
    own = docs.columns
    text = text_of()
    words = docs.withColumn("words", F.array_remove(F.split(text, _SPACE), ""))
    # Each projection names what the next one uses more than once, so that it is computed once.
    windows = words.withColumn(
        "windows",
        F.when(F.size("words") > 2, F.transform(
            F.slice("words", 1, F.size("words") - 2),
            lambda w, i: F.xxhash64(w, F.get(F.col("words"), i + 1), F.get(F.col("words"), i + 2)),
        )),
    )
    sorted_windows = windows.withColumn(
        "repeats",
        F.when(
            F.size(F.array_distinct("windows")) < F.size("windows"),
            F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ),
    )
    starts = F.filter(F.col("repeats"), lambda s, i: (
        (F.get(F.col("repeats"), i + 1)["h"] == s["h"]) | ((i > 0) & (F.get(F.col("repeats"), i - 1)["h"] == s["h"]))
    ))
    covered = F.flatten(F.transform(starts, lambda s: F.array(s["i"], s["i"] + 1, s["i"] + 2)))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return (
        sorted_windows.withColumn("lines", F.when(text.contains("\n"), lines))
        .select(
            *own,
            F.size("words").cast("long").alias("n_words"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(text, _NOT_SYMBOLS, "")).cast("long").alias("n_symbols"),
            F.coalesce(F.size("lines") - F.size(F.array_distinct("lines")), F.lit(0)).cast("long").alias("n_dup_lines"),
            F.when(F.col("repeats").isNull(), 0).otherwise(F.size(F.array_distinct(covered))).cast("long").alias("n_repeat_words"),
            F.length(F.regexp_replace(text, r"[^\p{Lu}]+", "")).cast("long").alias("n_upper"),
        )
    )


def shares() -> Column:
    """The measures that rules look at, each from 0 to 1, as a map from rule to step."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    rules = {
        "symbols": F.col("n_symbols") / chars,
        "capitals": F.col("n_upper") / chars,
        "repeated_lines": F.col("n_dup_lines") / words,
        "repeated_windows": F.col("n_repeat_words") / words,
    }
    return F.map_from_entries(F.array(*[
        F.struct(F.lit(k), F.ceil(F.least(v, F.lit(1.0)) * STEPS).cast("int")) for k, v in rules.items()
    ]))


def binomial_tail(n: Column, k: Column, p: Column) -> Column:
    """P(X <= k) for a binomial X of ``n`` trials with chance ``p``, summed exactly in logarithms."""
    odds = F.log(p / (1 - p))

    def step(state: Column, i: Column) -> Column:
        term = state["term"] + F.log((n - i + 1) / i) + odds
        high, low = F.greatest(state["total"], term), F.least(state["total"], term)
        return F.struct(term.alias("term"), (high + F.log1p(F.exp(low - high))).alias("total"))

    first = n * F.log(1 - p)
    terms = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<long>"))
    return F.aggregate(terms, F.struct(first.alias("term"), first.alias("total")), step, lambda s: F.exp(s["total"]))


def _paths(counted: DataFrame, strata: int) -> DataFrame:
    """``stratum, rule, cuts``: the cutoff of each rule at each position of its stratum's path.

    ``counted`` holds ``stratum, path_only, rule, step, n`` of good documents. A path follows the good
    documents of the other strata, or those set aside for it if there is only one stratum. It goes
    from 100, where nothing is rejected, to their highest values, and then through their quantiles.
    """
    own = counted.groupBy("stratum", "rule", "step").agg(F.sum("n").alias("own"))
    if strata > 1:
        every = own.groupBy("rule", "step").agg(F.sum("own").alias("n"))  # at most 101 rows for each rule
        followed = (
            own.select("stratum").distinct().crossJoin(F.broadcast(every)).join(own, ["stratum", "rule", "step"], "left")
            .withColumn("n", F.col("n") - F.coalesce("own", F.lit(0)))
        )
    else:
        followed = counted.withColumn("n", F.when(F.col("path_only"), F.col("n")).otherwise(0))
    by_rule = followed.groupBy("stratum", "rule").agg(F.sum("n").alias("total"), F.collect_list(F.struct("step", "n")).alias("at"))
    above = F.transform(F.sequence(F.lit(0), F.lit(STEPS)), lambda cutoff: F.aggregate(
        "at", F.lit(0).cast("long"), lambda s, x: s + F.when(x["step"] > cutoff, x["n"]).otherwise(0)))
    highest = F.size(F.filter("above", lambda n: n > 0))
    towards = F.transform(F.sequence(F.lit(0), F.lit(STEPS - 1)), lambda i: (
        F.ceil(F.lit(STEPS) - (STEPS - F.col("highest")) * i / STEPS).cast("int")))
    # Squares make the first quantiles, where most paths end, lie close together.
    through = F.transform(F.sequence(F.lit(0), F.lit(STEPS)), lambda i: (
        F.size(F.filter("above", lambda n: n > F.col("total") * i * i / STEPS**2))))
    return (
        by_rule.withColumn("above", above).withColumn("highest", highest)
        .select("stratum", "rule", F.concat(towards, through).alias("cuts"))
    )


def cutoffs(labelled: DataFrame, risk: Risk) -> DataFrame:
    """``stratum, cutoffs``: per stratum a map from rule to the strictest cutoff that is proven safe.

    ``labelled`` holds ``stratum, good, steps, text_hash`` per labelled document.
    """
    # Documents with equal steps shrink to one row before anything is joined.
    good = stored(
        labelled.where("good").groupBy(
            "stratum", (F.pmod("text_hash", F.lit(4)) == 0).alias("path_only"), F.map_entries("steps").alias("steps")
        ).agg(F.count(F.lit(1)).alias("n")),
        "good-steps",
    )
    strata = good.select("stratum").distinct().count()
    marks = good.select("*", F.explode("steps").alias("mark")).select("*", "mark.key", "mark.value").withColumnsRenamed({"key": "rule", "value": "step"})
    counted = marks.groupBy("stratum", "path_only", "rule", "step").agg(F.sum("n").alias("n"))
    paths = stored(_paths(counted, strata), "cutoff-paths")
    testing = marks if strata > 1 else marks.where(~F.col("path_only"))
    # A document is rejected from the first position on where one of its steps lies above the cutoff.
    positions = (
        testing.join(paths, ["stratum", "rule"])
        .withColumn("position", F.size(F.filter("cuts", lambda cut: cut >= F.col("step"))))
        .groupBy("stratum", "path_only", "steps").agg(F.min("position").alias("position"), F.first("n").alias("n"))
        .groupBy("stratum", "position").agg(F.sum("n").alias("n"))
        .groupBy("stratum").agg(F.sum("n").alias("n"), F.collect_list(F.struct("position", "n")).alias("at"))
    )
    tests = positions.select("stratum", "n", "at", F.explode(F.sequence(F.lit(0), F.lit(2 * STEPS))).alias("position")).withColumn(
        "rejected",
        F.aggregate("at", F.lit(0).cast("long"), lambda s, x: s + F.when(x["position"] <= F.col("position"), x["n"]).otherwise(0)),
    )
    accepted = (
        tests.where(F.col("rejected") < F.col("n") * risk.risk)
        .where(binomial_tail(F.col("n"), F.col("rejected"), F.lit(risk.risk)) <= risk.error / max(strata, 1))
        .groupBy("stratum").agg(F.max("position").alias("position"))
    )
    return (
        paths.join(accepted, "stratum").groupBy("stratum")
        .agg(F.map_from_entries(F.collect_list(F.struct("rule", F.get("cuts", F.col("position"))))).alias("cutoffs"))
    )


def judge(docs: DataFrame, labels: DataFrame, stratum: str = "lang", risk: Risk = Risk()) -> DataFrame:
    """Measures and verdict of every row of ``docs``.

    ``labels`` gives ``doc_id, quality`` (1 good, 0 bad) for some documents. A document fails the fixed
    limits (``base_failed``) with under 50 words, or with over half its words in repeated windows
    of three; ``kept`` is false then, or when a rule of its stratum rejects it.

    A NULL text has no words. Documents with a NULL stratum form a stratum of their own. Rows that
    repeat a document get equal results, and copies of a labelled text count once in each stratum. Without labels no rule is
    learnt and only the fixed limits apply. An empty table gives an empty result. Other columns of
    ``docs`` are ignored.

    Returns ``doc_id, text_hash, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept, rejected_by``.
    """
    own = docs.select("doc_id", "text", F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"))
    measured = measures(own).withColumn("steps", shares()).withColumn("text_hash", F.xxhash64(text_of())).drop("text")
    measured = stored(measured, "text-measures")
    quality = labels.where(F.col("quality").isNotNull()).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    # Copies prove no more than one document does; where their labels differ, the worst counts.
    labelled = (
        measured.join(quality, "doc_id").groupBy("stratum", "text_hash")
        .agg((F.min("quality") == 1).alias("good"), F.first("steps").alias("steps"))
    )
    limits = stored(cutoffs(labelled, risk), "quality-cutoffs")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rejecting = F.map_keys(F.map_filter("cutoffs", lambda rule, cutoff: F.element_at("steps", rule) > cutoff))
    return (
        measured.join(limits, "stratum", "left")
        .withColumn("base_failed", failed)
        .withColumn("rejected_by", F.coalesce(F.array_sort(rejecting), F.array().cast("array<string>")))
        .select(
            "doc_id", "text_hash", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
            (~F.col("base_failed") & (F.size("rejected_by") == 0)).alias("kept"), "rejected_by",
        )
    )
