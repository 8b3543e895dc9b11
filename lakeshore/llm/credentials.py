"""Search for leaked credentials, and separation of live ones from copied examples.

Candidates are found by pattern. A key that stands in the documentation of many projects is an
example; a key that only one owner has may open a door. So every candidate value is hashed and
counted over the corpus: in how many repositories it occurs, and under how many owners. Either
count can show that a value is an example, as one owner may host the copies of many people.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.common import join_documents, stored, text_of
from lakeshore.llm.spans import SPAN, find_spans, where_present

KINDS = ("assign", "access", "hex")

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+"""
_ASSIGNED = r"""^(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)$"""
ACCESS = "AKIA[A-Z0-9]{16,}"
HEX = "[0-9a-f]{24,}"
#: Long strings that mix digits and both cases, as random keys do.
OPAQUE = "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"


def _secret(span: Column) -> Column:
    """The credential itself: for an assignment, the assigned value."""
    return F.when(span["kind"] == "assign", F.regexp_extract(span["value"], _ASSIGNED, 1)).otherwise(span["value"])


def candidates(text: Column) -> Column:
    """Spans of ``text`` that look like credentials."""
    mixed = lambda v: v.rlike("[0-9]") & v.rlike("[a-z]") & v.rlike("[A-Z]")
    return F.concat(
        where_present(text, text.rlike("[:=]"), find_spans(
            text, "assign", 0, ASSIGN, lambda v: F.length(F.regexp_extract(v, _ASSIGNED, 1)) >= 6)),
        where_present(text, text.contains("AKIA"), find_spans(text, "access", 1, ACCESS, lambda v: F.lit(True))),
        where_present(text, text.rlike("[0-9a-f]{24}"), find_spans(text, "hex", 2, HEX, lambda v: F.lit(True))),
        where_present(text, text.rlike("[A-Za-z0-9+/_-]{20}"), find_spans(text, "opaque", 3, OPAQUE, mixed)),
    )


def find_credentials(
    docs: DataFrame, repository: str = "doc_id", owner: str = "source", example_owners: int = 3, example_repositories: int = 10
) -> DataFrame:
    """The credential candidates of every row of ``docs`` and what their spread says about them.

    ``repository`` and ``owner`` name the columns that tell where a text was published and by whom.
    A value found under ``example_owners`` owners or more, or in ``example_repositories`` repositories or
    more, is a copied example; any other one looks live. Where the owner is NULL, each repository counts
    as an owner. A NULL repository counts as one of its own.

    Returns ``doc_id, text_hash``, ``spans`` (pattern matches, and other random-looking strings of
    kind ``opaque`` where they look live and no pattern covers them), ``n_live``, ``n_examples`` and
    ``spread``: for each candidate its ``start, end, kind, n_owners, n_repositories``.
    A NULL text is read as empty. Rows that repeat a document get equal results and count as one
    repository. An empty table gives an empty result. Other columns of ``docs`` are ignored.
    """
    scanned = docs.select(
        "doc_id", F.xxhash64(text_of()).alias("text_hash"), F.col(repository).cast("string").alias("repository"),
        F.col(owner).cast("string").alias("owner"), F.array_sort(candidates(text_of())).alias("all"),
    )
    patterned = F.filter("all", lambda s: s["kind"] != "opaque")
    clear = F.filter("all", lambda s: (s["kind"] == "opaque") & ~F.exists(
        F.col("patterned"), lambda o: (o["start"] < s["end"]) & (s["start"] < o["end"])))
    found = stored(
        scanned.withColumn("patterned", patterned).withColumn("clear", clear).drop("all"), "credential-candidates"
    )
    every = found.select(
        "doc_id", "text_hash", "repository", "owner", F.explode(F.concat("patterned", "clear")).alias("span")
    ).withColumn("secret_hash", F.sha2(_secret(F.col("span")), 256))
    # Equal values shrink to one row per repository, then per owner, before they meet.
    spread = (
        every.groupBy("secret_hash", "owner", "repository").agg(F.lit(1).alias("one"))
        .groupBy("secret_hash", "owner", F.when(F.col("owner").isNull(), F.col("repository")).alias("ownerless")).agg(F.count(F.lit(1)).alias("repositories"))
        .groupBy("secret_hash").agg(F.sum("repositories").alias("n_repositories"), F.count(F.lit(1)).alias("n_owners"))
    )
    judged = (
        every.join(spread, "secret_hash")
        .withColumn("live", (F.col("n_owners") < example_owners) & (F.col("n_repositories") < example_repositories))
        .groupBy("doc_id", "text_hash").agg(
            F.collect_set(F.when((F.col("span.kind") == "opaque") & F.col("live"), F.col("span"))).alias("opaque"),
            F.size(F.collect_set(F.when(F.col("live"), F.col("span")))).alias("n_live"),
            F.size(F.collect_set(F.when(~F.col("live"), F.col("span")))).alias("n_examples"),
            F.array_sort(F.collect_set(F.struct("span.start", "span.end", "span.kind", "n_owners", "n_repositories"))).alias("spread"),
        )
    )
    nothing = F.array().cast(f"array<{SPAN}>")
    return join_documents(found, judged, "left").select(
        "doc_id", "text_hash",
        F.array_sort(F.concat("patterned", F.coalesce("opaque", nothing))).alias("spans"),
        F.coalesce("n_live", F.lit(0)).cast("long").alias("n_live"),
        F.coalesce("n_examples", F.lit(0)).cast("long").alias("n_examples"),
        F.coalesce("spread", F.array().cast(judged.schema["spread"].dataType)).alias("spread"),
    )
