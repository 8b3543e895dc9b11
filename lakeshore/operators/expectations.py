"""Expectation suites: named lists of column expectations evaluated to verdict rows.

A suite is evaluated in one pass: the grouping its uniqueness expectation needs also carries
the counters of every row-level expectation; only the verdict rows leave the executors.

Every verdict row carries ``expectation_type, column_name, element_count, missing_count,
unexpected_count, unexpected_percent, success``. NULLs are skipped and left out of the
percentage's denominator, except for the not-NULL expectation, where they are what is counted.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.functions import strftime_ymd_hms_ok

NOT_NULL = "expect_column_values_to_not_be_null"
UNIQUE = "expect_column_values_to_be_unique"
BETWEEN = "expect_column_values_to_be_between"
IN_SET = "expect_column_values_to_be_in_set"
STRFTIME = "expect_column_values_to_match_strftime_format"

#: The strftime layouts the format expectation can check.
SUPPORTED_STRFTIME = ("%Y-%m-%d %H:%M:%S",)

#: The five order statuses of the shop's order lifecycle.
ORDER_STATUSES = ("pending", "processing", "completed", "cancelled", "failed")

RESULT_COLUMNS = (
    "expectation_type",
    "column_name",
    "element_count",
    "missing_count",
    "unexpected_count",
    "unexpected_percent",
    "success",
)


@dataclass(frozen=True)
class Expectation:
    expectation_type: str
    column: str
    kwargs: dict = field(default_factory=dict)
    meta: dict = field(default_factory=dict)


@dataclass(frozen=True)
class Suite:
    name: str
    expectations: tuple

    def __post_init__(self):
        for e in self.expectations:
            if e.expectation_type == STRFTIME and e.kwargs.get("strftime_format") not in SUPPORTED_STRFTIME:
                raise ValueError(f"unsupported strftime format {e.kwargs.get('strftime_format')!r}")


def expect_not_null(column: str) -> Expectation:
    return Expectation(NOT_NULL, column)


def expect_unique(column: str) -> Expectation:
    return Expectation(UNIQUE, column)


def expect_between(column: str, min_value, max_value) -> Expectation:
    return Expectation(BETWEEN, column, {"min_value": min_value, "max_value": max_value})


def expect_in_set(column: str, value_set: Sequence) -> Expectation:
    return Expectation(IN_SET, column, {"value_set": tuple(value_set)})


def expect_strftime_format(column: str, strftime_format: str = "%Y-%m-%d %H:%M:%S") -> Expectation:
    return Expectation(STRFTIME, column, {"strftime_format": strftime_format})


#: The orders suite: order key present and unique, totals within 0 to 1,000,000, a known status
#: and a well-formed creation time.
ORDERS_SUITE = Suite(
    "orders_suite",
    (
        expect_not_null("order_id"),
        expect_unique("order_id"),
        expect_between("total_amount", 0, 1000000),
        expect_in_set("status", ORDER_STATUSES),
        expect_strftime_format("created_at", "%Y-%m-%d %H:%M:%S"),
    ),
)


def _unexpected(e: Expectation) -> Column:
    c = F.col(e.column)
    if e.expectation_type == NOT_NULL:
        return c.isNull()
    if e.expectation_type == BETWEEN:
        lo, hi = e.kwargs.get("min_value"), e.kwargs.get("max_value")
        cond = F.lit(False)
        if lo is not None:
            cond = cond | (c < F.lit(lo))
        if hi is not None:
            cond = cond | (c > F.lit(hi))
        return c.isNotNull() & cond
    if e.expectation_type == IN_SET:
        return c.isNotNull() & ~c.isin(list(e.kwargs["value_set"]))
    if e.expectation_type == STRFTIME:
        return c.isNotNull() & ~strftime_ymd_hms_ok(c.cast("string"))
    raise ValueError(f"not a row-level expectation: {e.expectation_type}")


def broken_rules(suite: Suite) -> Column:
    """The columns whose rule a row breaks, in the order of the suite; rules that compare rows are left out."""
    rules = [e for e in suite.expectations if e.expectation_type != UNIQUE]
    return F.array_compact(F.array(*[F.when(_unexpected(e), F.lit(e.column)) for e in rules]))


def _verdict(e: Expectation, element: Column, missing: Column, unexpected: Column) -> Column:
    denominator = element if e.expectation_type == NOT_NULL else element - missing
    percent = F.when(denominator > 0, F.lit(100.0) * unexpected / denominator)
    return F.struct(
        F.lit(e.expectation_type).alias("expectation_type"),
        F.lit(e.column).alias("column_name"),
        element.cast("bigint").alias("element_count"),
        missing.cast("bigint").alias("missing_count"),
        unexpected.cast("bigint").alias("unexpected_count"),
        percent.cast("double").alias("unexpected_percent"),
        (unexpected == 0).alias("success"),
    )


def evaluate(df: DataFrame, expectations: Sequence[Expectation], by: Sequence[str] = ()) -> DataFrame:
    """Verdict rows for ``expectations`` on ``df`` - or on every group of ``by`` - ordered by
    group and then as given.

    The table is read once: when the suite has a uniqueness expectation, the row-level counters
    are computed per value of its column (partially on every map task) and summed afterwards, so
    the grouping that uniqueness needs carries everything else too.
    """
    by = list(by)
    row_level = [(i, e) for i, e in enumerate(expectations) if e.expectation_type != UNIQUE]
    unique = [(i, e) for i, e in enumerate(expectations) if e.expectation_type == UNIQUE]
    counters = []
    for i, e in row_level:
        counters.append((f"m{i}", F.col(e.column).isNull()))
        counters.append((f"u{i}", _unexpected(e)))
    parts = []
    carried = False
    for j, (i, e) in enumerate(unique):
        carry = counters if j == 0 else []
        carried = carried or bool(carry)
        per_value = df.groupBy(*by, F.col(e.column).alias("__k")).agg(
            F.count(F.lit(1)).alias("__c"), *[F.count_if(cond).alias(name) for name, cond in carry]
        )
        stats = per_value.groupBy(*by).agg(
            F.coalesce(F.sum("__c"), F.lit(0)).alias("n"),
            F.coalesce(F.sum(F.when(F.col("__k").isNull(), F.col("__c"))), F.lit(0)).alias("m"),
            F.coalesce(F.sum(F.when(F.col("__k").isNotNull() & (F.col("__c") > 1), F.col("__c"))), F.lit(0)).alias("u"),
            *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name, _ in carry],
        )
        verdicts = [F.struct(F.lit(i).alias("pos"), _verdict(e, F.col("n"), F.col("m"), F.col("u")).alias("v"))]
        if carry:
            verdicts += [
                F.struct(F.lit(r).alias("pos"), _verdict(re_, F.col("n"), F.col(f"m{r}"), F.col(f"u{r}")).alias("v"))
                for r, re_ in row_level
            ]
        parts.append(stats.select(*by, F.inline(F.array(*verdicts))))
    if row_level and not carried:
        stats = df.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), *[F.count_if(cond).alias(name) for name, cond in counters])
        verdicts = [
            F.struct(F.lit(i).alias("pos"), _verdict(e, F.col("n"), F.col(f"m{i}"), F.col(f"u{i}")).alias("v"))
            for i, e in row_level
        ]
        parts.append(stats.select(*by, F.inline(F.array(*verdicts))))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result.select(*by, "pos", "v.*").orderBy(*by, "pos").drop("pos")


def validate_suite(df: DataFrame, suite: Suite = ORDERS_SUITE, by: Sequence[str] = ()) -> DataFrame:
    """One verdict row per expectation of ``suite`` (per group of ``by``) plus ``suite_success``
    on every row: true when all of the group's expectations succeed."""
    verdicts = evaluate(df, suite.expectations, by)
    overall = Window.partitionBy(*[F.col(c) for c in by]) if by else Window.partitionBy(F.lit(suite.name))
    return verdicts.withColumn("suite_success", F.min(F.col("success").cast("int")).over(overall) == 1)


def validate_partition(df: DataFrame, ds: str, suite: Suite = ORDERS_SUITE, ds_column: str = "ds",
                       run_prefix: str = "fact_orders_validation_") -> DataFrame:
    """The suite's verdicts on one landing day, tagged with ``run_name``."""
    day = df.where(F.col(ds_column) == F.lit(ds))
    verdicts = validate_suite(day, suite)
    return verdicts.select(F.lit(run_prefix + ds).alias("run_name"), *verdicts.columns)


def validate_partitions(df: DataFrame, suite: Suite = ORDERS_SUITE, ds_column: str = "ds",
                        run_prefix: str = "fact_orders_validation_") -> DataFrame:
    """``validate_partition`` for every day present, evaluated in one pass over the table."""
    verdicts = validate_suite(df, suite, by=[ds_column])
    return verdicts.select(
        F.concat(F.lit(run_prefix), F.col(ds_column)).alias("run_name"),
        *[c for c in verdicts.columns if c != ds_column],
    )


def summarize_runs(history: DataFrame, suite_name: str = "orders_suite") -> DataFrame:
    """Per suite and run: expectations evaluated, passed and failed, and the run's verdict.

    Runs of one name are told apart by ``run_id``, if ``history`` has it.
    """
    run_id = ["run_id"] if "run_id" in history.columns else []
    return history.groupBy(
        *run_id,
        F.coalesce(F.col("suite_name"), F.lit(suite_name)).alias("suite_name") if "suite_name" in history.columns
        else F.lit(suite_name).alias("suite_name"),
        "run_name",
    ).agg(
        F.count(F.lit(1)).alias("evaluated"),
        F.count_if(F.col("success")).alias("successful"),
        F.count_if(~F.col("success")).alias("failed"),
    ).withColumn("success", F.col("failed") == 0).drop("run_id")
