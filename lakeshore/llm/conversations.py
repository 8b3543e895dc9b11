"""Repair of chat conversations: the cheapest edits that leave a well-formed one.

Turns are sorted into ranges, so a conversation with a large share of all turns spreads over many tasks.
Within a range a conversation is a block of one-letter codes, and ``edit_paths`` works on blocks: first the
costs through each block, which tell every block what lies ahead of it, then the edits inside each block,
and last the state in which each block is entered. Only the costs and states of its blocks ever meet in one
place, one entry for up to 16,384 turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.llm import edit_paths
from lakeshore.llm.common import stored

#: A block holds up to two to this power turns.
BLOCK_BITS = 14

_SPACE = " \t\n\x0b\x0c\r"
_EDIT_COSTS = {"K": edit_paths.KEEP, "R": edit_paths.REROLE, "D": edit_paths.DELETE, "I": edit_paths.INSERT}
_LEGAL_PAIRS = {"su", "ua", "au"}
_ARROW_TYPES = {
    "long": pa.int64(), "int": pa.int32(), "string": pa.string(), "boolean": pa.bool_(), "array<int>": pa.list_(pa.int32()),
    "array<string>": pa.list_(pa.string()), "array<double>": pa.list_(pa.float64()), "array<array<double>>": pa.list_(pa.list_(pa.float64())),
}


def _role() -> Column:
    return F.coalesce("role", F.lit(" "))


def _text() -> Column:
    return F.coalesce("text", F.lit(" "))


def ordered_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text_sha256, fault, pos``; ``pos`` grows along each conversation.

    The first fault of a turn counts: ``blank`` without visible text, ``duplicate`` if its role and text
    were seen earlier in the conversation, ``truncated`` if its text does not end in ``.``, ``!`` or ``?``.
    """
    seen = F.rtrim(_text(), F.lit(_SPACE))
    rows = turns.select(
        "conv_id", "turn", _role().alias("role"), F.sha2(_text(), 256).alias("text_sha256"),
        (seen == "").alias("blank"), (~F.right(seen, F.lit(1)).isin(".", "!", "?")).alias("truncated"),
        F.monotonically_increasing_id().alias("row"),  # lets the ranges part even equal rows
    )
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text_sha256"), F.col("row")]
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("row")
    placed = stored(placed.withColumn("pos", F.monotonically_increasing_id()), "ordered-turns")
    firsts = placed.where(~F.col("blank")).groupBy("conv_id", "role", "text_sha256").agg(F.min("pos").alias("pos"))
    marked = placed.join(firsts.select("pos", F.lit(True).alias("first")), "pos", "left")
    fault = F.when(F.col("blank"), "blank").when(F.col("first").isNull(), "duplicate").when(F.col("truncated"), "truncated")
    return stored(marked.select("conv_id", "turn", "role", "text_sha256", fault.alias("fault"), "pos"), "turn-faults")


def turn_blocks(ordered: DataFrame) -> DataFrame:
    """``conv_id, start, codes``: the codes of neighbouring turns, from position ``start`` on."""
    initial = F.substring("role", 1, 1)
    sound = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    code = (
        F.when(F.col("fault").isin("blank", "duplicate"), edit_paths.FAULTY)
        .when(F.col("fault") == "truncated", F.upper(sound)).otherwise(sound)
    )
    turns = F.array_sort(F.collect_list(F.struct("pos", code.alias("code"))))
    return (
        ordered.groupBy("conv_id", F.shiftright("pos", BLOCK_BITS).alias("block")).agg(turns.alias("turns"))
        .select("conv_id", F.col("turns")[0]["pos"].alias("start"), F.array_join("turns.code", "").alias("codes"))
    )


def _map_rows(df: DataFrame, function: Callable[..., Iterator[tuple]], columns: dict[str, str]) -> DataFrame:
    """The rows that ``function`` makes of each row of ``df``, in parts of bounded size."""

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        arrays = [pa.array(values, _ARROW_TYPES[t]) for values, t in zip(zip(*rows), columns.values())]
        return pa.RecordBatch.from_arrays(arrays, names=list(columns))

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                rows.extend(function(*row))
                if len(rows) >= 20_000:
                    yield packed(rows)
                    rows = []
        if rows:
            yield packed(rows)

    return df.mapInArrow(mapped, ", ".join(f"{name} {t}" for name, t in columns.items()))


def _chains(blocks: DataFrame, values: DataFrame, value: str) -> DataFrame:
    """``starts, values``: what ``values`` holds for the blocks of each conversation, in order."""
    chain = F.array_sort(F.collect_list(F.struct("start", F.col(value).alias("value"))))
    found = blocks.select("conv_id", "start").join(values, "start").groupBy("conv_id").agg(chain.alias("chain"))
    return found.select("chain.start", "chain.value")


def turn_edits(blocks: DataFrame) -> DataFrame:
    """``pos, nth, edit, new_role``: the edits of every turn, insertions before the turn that follows them.

    ``nth`` orders edits with the same position. Insertions at the end of a conversation have the position
    of its last turn.
    """

    def price(start, codes):
        yield start, edit_paths.block_costs(codes)

    def look_ahead(starts, costs):
        for i, (start, ahead) in enumerate(zip(starts, edit_paths.costs_ahead(costs))):
            yield start, ahead, i == 0, i == len(starts) - 1

    def treat(start, codes, ahead, opens, ends):
        entries = [edit_paths.START] if opens else range(4)
        exits, edits = zip(*(edit_paths.block_edits(codes, entry, tuple(ahead)) for entry in entries))
        yield start, codes, ends, exits, edits

    def enter(starts, exits):
        state = edit_paths.START
        for start, after in zip(starts, exits):
            yield start, state
            state = after[state if len(after) > 1 else 0]

    def spell_out(start, codes, ends, edits, entry):
        pos, last = start, start + len(codes) - 1
        for nth, (letter, role) in enumerate(edit_paths.with_roles(codes, edits[entry if len(edits) > 1 else 0], entry, ends)):
            yield min(pos, last), nth, letter, role
            pos += letter != "I"

    costs = _map_rows(blocks.select("start", "codes"), price, {"start": "long", "costs": "array<array<double>>"})
    ahead = _map_rows(
        _chains(blocks, costs, "costs"), look_ahead,
        {"start": "long", "ahead": "array<double>", "opens": "boolean", "ends": "boolean"},
    )
    treated = stored(
        _map_rows(
            blocks.select("start", "codes").join(ahead, "start"), treat,
            {"start": "long", "codes": "string", "ends": "boolean", "exits": "array<int>", "edits": "array<string>"},
        ),
        "block-edits",
    )
    entries = _map_rows(_chains(blocks, treated, "exits"), enter, {"start": "long", "entry": "int"})
    return _map_rows(
        treated.drop("exits").join(entries, "start"), spell_out,
        {"pos": "long", "nth": "int", "edit": "string", "new_role": "string"},
    )


def repair(turns: DataFrame) -> DataFrame:
    """The turns of every conversation with the edit that each gets, inserted turns included.

    Turns of a conversation (``conv_id, turn, role, text``) are taken by ``turn``, NULL first, then by
    role and text digest. ``edit`` is K (kept), R (another role), D (deleted) or I (inserted, with an empty
    text). Blank and repeated turns are always deleted. Of equally cheap edits, those whose letters come
    first in ASCII order win; a change of role or an insertion costs 2, a deletion 3, and a truncated turn that
    stays 1.

    Returns ``conv_id, pos, nth, edit, turn, old_role, fault, role, text``, where ``pos, nth`` order a
    conversation and ``role, text`` are those of the repaired conversation, NULL for deleted turns. A NULL
    role or text reads as one space. A NULL ``conv_id`` is a conversation like any other. An empty table
    gives an empty result. Other columns are ignored.
    """
    ordered = ordered_turns(turns)
    edits = turn_edits(stored(turn_blocks(ordered), "turn-blocks"))
    edited = stored(
        edits.join(ordered, "pos").select(
            "conv_id", "pos", "nth", "edit", F.when(F.col("edit") != "I", F.col("turn")).alias("turn"),
            F.when(F.col("edit") != "I", F.col("role")).alias("old_role"), F.when(F.col("edit") != "I", F.col("fault")).alias("fault"),
            F.when(F.col("edit") == "K", F.col("role")).otherwise(F.col("new_role")).alias("role"), "text_sha256",
        ),
        "edited-turns",
    )
    stays = F.col("edit").isin("K", "R")
    # Turns that stay differ from each other in role or text, so this join has one row for each.
    texts = turns.groupBy(
        F.col("conv_id").alias("__conv_id"), _role().alias("__role"), F.sha2(_text(), 256).alias("__sha256")
    ).agg(F.any_value(_text()).alias("text"))
    same = F.col("conv_id").eqNullSafe(F.col("__conv_id")) & (F.col("old_role") == F.col("__role")) & (F.col("text_sha256") == F.col("__sha256"))
    with_text = edited.where(stays).join(texts, same).select(*edited.columns, "text")
    others = edited.where(~stays).withColumn("text", F.when(F.col("edit") == "I", ""))
    return with_text.union(others).drop("text_sha256")


class _Report:
    """Running figures of one conversation, fed turn by turn."""

    def __init__(self):
        self.counts = dict.fromkeys(("gaps", "blank", "duplicate", "truncated", "illegal", "cost"), 0)
        self.last_turn = self.last_initial = None
        self.letters: list[str] = []
        self.digest, self.separator = hashlib.sha256(), ""

    def add(self, edit, turn, old_role, fault, role, text) -> None:
        self.letters.append(edit)
        self.counts["cost"] += _EDIT_COSTS[edit] + (fault == "truncated" and edit != "D")
        if edit != "I":
            if fault:
                self.counts[fault] += 1
            if self.last_initial is not None:
                self.counts["illegal"] += self.last_initial + old_role[:1] not in _LEGAL_PAIRS
            self.last_initial = old_role[:1]
            if turn is not None:
                if self.last_turn is not None:
                    self.counts["gaps"] += max(turn - self.last_turn - 1, 0)
                self.last_turn = turn
        if edit != "D":
            self.digest.update(f"{self.separator}{role}:{text}".encode())
            self.separator = "\n"


def summarise(repaired: DataFrame) -> DataFrame:
    """One row for each conversation that ``repair`` returns: its faults, the cost and letters of its edits,
    and the SHA-256 of its repaired turns (``role:text``, joined by line breaks).

    ``gaps`` counts missing turn numbers and ``illegal`` neighbouring turns whose roles don't follow each
    other. Turns stream through in order; only the edit letters of a conversation are held.
    """
    columns = ["edit", "turn", "old_role", "fault", "role", "text"]

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, reports, id_type = [], [], None

        def finished(n: int) -> pa.RecordBatch:
            done = [reports.pop(0) for _ in range(n)]
            arrays = [pa.array([ids.pop(0) for _ in range(n)], id_type)]
            arrays += [pa.array([r.counts[name] for r in done], pa.int64()) for name in _Report().counts]
            arrays += [pa.array(["".join(r.letters) for r in done], pa.string()), pa.array([r.digest.hexdigest() for r in done], pa.string())]
            return pa.RecordBatch.from_arrays(arrays, names=["conv_id", *_Report().counts, "audit", "repaired_sha256"])

        for batch in batches:
            id_type = batch.schema.field("conv_id").type
            for conv_id, *turn in zip(*(batch.column(c).to_pylist() for c in ["conv_id", *columns])):
                if not ids or ids[-1] != conv_id:
                    ids.append(conv_id)
                    reports.append(_Report())
                reports[-1].add(*turn)
            if len(ids) > 1:
                yield finished(len(ids) - 1)
        if ids:
            yield finished(1)

    counts = ", ".join(f"{name} long" for name in _Report().counts)
    return (
        repaired.repartition("conv_id").sortWithinPartitions("conv_id", "pos", "nth").select("conv_id", *columns)
        .mapInArrow(report, f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, {counts}, audit string, repaired_sha256 string")
    )
