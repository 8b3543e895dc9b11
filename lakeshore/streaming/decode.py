"""Decoding stream payloads: strict UTF-8, then exactly one JSON value.

The decoding rules are those of a standard JSON reader: the bare words ``NaN``, ``Infinity`` and
``-Infinity`` count as numbers, the last of repeated keys wins, surrounding JSON white space is
allowed, and empty text, a byte-order mark, single quotes, truncation and trailing text are
rejected. Values may be nested to any depth. Half of a surrogate pair in a field reads as ``?``. A field
whose value is nested over 1,000 levels is NULL, or keeps the value of an earlier repeat of its key.

Everything is built-in Spark. ``from_json`` alone is too lenient: it ignores text after a complete
value and reads the number 12 and the text "12" alike. So the verdict reads a payload twice, once as
the value of a key and once as the element of a list, which no text but a single value survives, and
fields are read from a copy of the payload in which every string starts with a mark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Record types that have a handler.
ROUTES = ("order", "customer", "product")

#: Reasons a delivery cannot be decoded, in the order they are tested.
ERROR_TYPES = ("invalid_utf8", "invalid_json", "not_an_object")

#: Typed top-level fields lifted for the handlers: name and JSON kind.
FIELDS = (
    ("order_id", "int"),
    ("customer_id", "int"),
    ("status", "text"),
    ("created_at", "text"),
    ("amount", "number"),
    ("email", "text"),
    ("first_name", "text"),
    ("last_name", "text"),
    ("updated_at", "text"),
    ("product_id", "int"),
    ("sku", "text"),
    ("warehouse", "text"),
    ("quantity", "int"),
    ("ts", "text"),
)

#: Starts every string of a marked payload.
MARK = "~"

_STANDARD = {
    "allowSingleQuotes": "false",
    **{limit: str(2**31 - 1) for limit in ("maxNestingDepth", "maxNumLen", "maxStringLen")},
}
_ESCAPE = r'\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4})'
_PLAIN_STRING = r'"[^"\\\x00-\x1f]*+"'
_STRING_BODY = r'[^"\\]*+(?:\\.[^"\\]*+)*+"?'
#: The longest key that Spark's JSON reader takes, in characters.
_LONGEST_KEY = 50_000


def _reads(json: Column) -> Column:
    """Whether ``json`` starts with a complete JSON value."""
    return F.from_json(json, "_corrupt_record string", _STANDARD)["_corrupt_record"].isNull()


def _is_one_value(skeleton: Column) -> Column:
    """Whether a text whose strings are all empty is exactly one JSON value.

    ``1}`` and ``1,"k":2`` pass as the value of a key, ``1]`` and ``1,2`` as the element of a list,
    and only a single value passes as both. The reader also takes ``+Infinity`` and ``-INF``.
    """
    return (
        _reads(F.concat(F.lit('{"":'), skeleton, F.lit("}")))
        & _reads(F.concat(F.lit('{"":['), skeleton, F.lit("]}")))
        & ~(skeleton.contains("INF") | skeleton.contains("+I"))
    )


def _marked(text: Column) -> Column:
    """Valid JSON with ``MARK`` at the start of every string; keys too long for the reader are emptied."""
    long_key = rf'(?=(?:[^"\\]|\\.){{{_LONGEST_KEY - 1}}}+)[^"\\]*+(?:\\.[^"\\]*+)*+("\s*+:)'
    return F.when(
        F.length(text) < _LONGEST_KEY, F.regexp_replace(text, f'(?s)"({_STRING_BODY})', f'"{MARK}$1')
    ).otherwise(F.regexp_replace(text, f'(?s)"(?:{long_key}|({_STRING_BODY}))', f'"{MARK}$1$2'))


def _string(raw: Column) -> Column:
    """A field's text if it is a string, else NULL."""
    return F.when(raw.startswith(MARK), F.substring(raw, 2, 2**31 - 1))


def _typed(raw: Column, kind: str) -> Column:
    """A field read from marked JSON as its ``kind``; NULL if it is of another kind or does not fit."""
    if kind == "text":
        return _string(raw)
    whole = raw.rlike("^-?[0-9]+$")
    if kind == "int":
        return F.when(whole, raw.try_cast("bigint"))
    # The reader puts the bare words for non-finite numbers in quotes; strings carry the mark.
    number = F.regexp_replace(raw, '"', "").try_cast("double")
    too_large = whole & (F.abs(number) == float("inf"))
    return F.when(raw.rlike('^[-0-9"]') & ~too_large, number)


def _record_type(marked: Column, raw: Column) -> Column:
    """The ``type`` if it is a string, ``unknown`` if the key is absent, else NULL."""
    # With a first ``type`` put before all others, only an object without one of its own keeps it.
    filled = F.regexp_replace(marked, r"^\s*\{\s*\}", '{"":0}')
    probe = F.from_json(
        F.regexp_replace(filled, r"^\s*\{", f'{{"{MARK}type":"absent",'),
        f"`{MARK}type` string, _corrupt_record string", _STANDARD,
    )
    absent = (probe[f"{MARK}type"] == "absent") & probe["_corrupt_record"].isNull()
    return F.when(raw.isNull(), F.when(absent, F.lit("unknown"))).otherwise(_string(raw))


ENVELOPE = ("stream_name", "shard_id", "seq", "arrival_ts")


def spread(batch: DataFrame) -> DataFrame:
    """A micro-batch dealt over the cluster's cores, so that decoding runs on all of them. Batches are
    capped in size, which keeps this shuffle small; whole tables are decoded where they are read."""
    return batch.repartition(max(batch.sparkSession.sparkContext.defaultParallelism, 1))


def with_decoded(records: DataFrame, data_col: str = "data") -> DataFrame:
    """``records`` plus a ``decoded`` struct: ``error_type`` (NULL for a JSON object), ``payload`` (the
    text, NULL unless it is UTF-8), ``record_type`` and the typed ``FIELDS``."""
    text = F.col(data_col).cast("string")
    payload, skeleton, marked, fields = (F.col(f"__{name}") for name in ("payload", "skeleton", "marked", "fields"))
    schema = ", ".join(f"`{MARK}{name}` string" for name in ("type", *(name for name, _ in FIELDS)))
    error_type = (
        F.when(F.col(data_col).isNotNull() & payload.isNull(), "invalid_utf8")
        .when(payload.isNull() | ~_is_one_value(skeleton), "invalid_json")
        .when(~skeleton.rlike(r"^\s*\{"), "not_an_object")
    )
    decoded = F.struct(
        error_type.alias("error_type"),
        payload.alias("payload"),
        _record_type(marked, fields[f"{MARK}type"]).alias("record_type"),
        *[_typed(fields[f"{MARK}{name}"], kind).alias(name) for name, kind in FIELDS],
    )
    parts = (
        records.withColumn("__payload", F.when(F.is_valid_utf8(text), text))
        .withColumns({
            "__skeleton": F.regexp_replace(F.regexp_replace(payload, _ESCAPE, "?"), _PLAIN_STRING, '""'),
            "__marked": _marked(payload),
        })
        .withColumn("__fields", F.from_json(marked, schema, _STANDARD))
    )
    # The optimizer copies an expression into every filter that reads it, but never one inside a
    # generator. So the struct passes through ``explode``, and each payload is decoded only once.
    return parts.select(*[F.col(f"`{c}`") for c in records.columns], F.explode(F.array(decoded)).alias("decoded"))


def outcome(decoded: Column | None = None) -> Column:
    """A delivery's outcome: its error type, its route, or ``ignored``."""
    decoded = F.col("decoded") if decoded is None else decoded
    return F.coalesce(
        decoded["error_type"],
        F.when(decoded["record_type"].isin(list(ROUTES)), decoded["record_type"]),
        F.lit("ignored"),
    )


def decode_json(records: DataFrame) -> DataFrame:
    """Deliveries whose payload is a JSON object: envelope, ``payload`` and ``record_type``
    (the top-level ``type`` when a string, ``unknown`` when absent, NULL otherwise)."""
    d = with_decoded(records)
    return d.where(F.col("decoded.error_type").isNull()).select(
        *ENVELOPE, F.col("decoded.payload").alias("payload"), F.col("decoded.record_type").alias("record_type")
    )


def dead_letters(records: DataFrame) -> DataFrame:
    """Deliveries that cannot be decoded as a JSON object, with ``error_type``."""
    d = with_decoded(records)
    return d.where(F.col("decoded.error_type").isNotNull()).select(
        *ENVELOPE, "data", F.col("decoded.error_type").alias("error_type")
    )


def route_by_type(decoded_records: DataFrame) -> DataFrame:
    """Decoded records whose type has a handler, tagged with ``route``; others are ignored."""
    return decoded_records.where(F.col("record_type").isin(list(ROUTES))).select(
        *ENVELOPE, F.col("record_type").alias("route"), "payload"
    )


PROCESSED_AT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def stamp_processed_at(decoded_records: DataFrame) -> DataFrame:
    """Add ``processed_at``: the query's (micro-batch's) start time as UTC ISO-8601 text with
    six fractional digits and no offset."""
    return decoded_records.withColumn(
        "processed_at", F.date_format(F.current_timestamp(), PROCESSED_AT_FORMAT)
    )
