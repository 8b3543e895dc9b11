"""Table profiles, freshness, volume series and anomaly detection.

Profiles hold one row per column. Anomaly detectors use
``blocked_row_window`` so that a long series is spread over many tasks.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, DoubleType, FloatType, MapType, StructType

from lakeshore.functions import hour_start, is_missing
from lakeshore.operators.windows import blocked_row_window

PROFILE_COLUMNS = ("column_name", "total_rows", "null_percentage", "duplicate_percentage", "unique_values")


def _profile_aggs(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    types = {f.name: f.dataType for f in df.schema.fields}
    missing = [F.count_if(is_missing(F.col(c), types[c])).alias(f"__m{i}") for i, c in enumerate(columns)]
    return [F.count(F.lit(1)).alias("__total"), *missing]


def _value_text(column: str, kind: DataType) -> Column:
    """Text that is equal for equal values of a column, and only for them."""
    value = F.col(column)
    if isinstance(kind, (StructType, ArrayType, MapType)):
        return F.to_json(F.struct(value), {"ignoreNullFields": "false"})
    if isinstance(kind, BinaryType):
        return F.hex(value)
    if isinstance(kind, (FloatType, DoubleType)):
        value = value + F.lit(0.0)  # -0.0 equals 0.0
    return value.cast("string")


def _unique_values(df: DataFrame, columns: Sequence[str], by: Sequence[str], rsd: float | None) -> DataFrame:
    """Distinct counts of every column's non-missing values, per group: exact, or HyperLogLog++ with ``rsd``.

    Values are laid out long (one narrow row per group, column and value), so an exact count never
    copies whole rows per column, and one small sketch per (group, column) is merged map-side.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    entries = [
        F.struct(F.lit(c).alias("column_name"), F.when(
            ~is_missing(F.col(c), types[c]), _value_text(c, types[c]) if rsd is None else F.xxhash64(F.col(c))
        ).alias("__value"))
        for c in columns
    ]
    long = df.select(*by, F.inline(F.array(*entries)))
    unique = F.count_distinct("__value") if rsd is None else F.approx_count_distinct("__value", rsd)
    return long.groupBy(*by, "column_name").agg(unique.alias("__unique"))


def _reshape(stats: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    total = F.col("__total")
    dup_pct = F.when(total > 0, F.lit(100.0) * (total - F.col("__distinct_rows")) / total)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            total.cast("bigint").alias("total_rows"),
            F.when(total > 0, F.lit(100.0) * F.col(f"__m{i}") / total).cast("double").alias("null_percentage"),
            dup_pct.cast("double").alias("duplicate_percentage"),
        )
        for i, c in enumerate(columns)
    ]
    return stats.select(*keys, F.inline(F.array(*rows)))


def _with_distinct_rows(df: DataFrame, stats: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add ``__distinct_rows`` to the statistics.

    It is a separate aggregate, combined by key with a union and ``max`` instead of a join, so that
    the other statistics need no pass over the distinct rows.
    """
    rows = df.groupBy(*df.columns).agg(F.lit(1).alias("__one"))
    distinct = rows.groupBy(*by).agg(F.count(F.lit(1)).alias("__distinct_rows"))
    if not by:
        distinct = rows.agg(F.count(F.lit(1)).alias("__distinct_rows"))
    both = stats.unionByName(distinct, allowMissingColumns=True)
    others = [c for c in stats.columns if c not in by]
    combined = both.groupBy(*by).agg(*[F.max(c).alias(c) for c in others],
                                     F.coalesce(F.max("__distinct_rows"), F.lit(0)).alias("__distinct_rows"))
    return combined.where(F.col("__total").isNotNull())


def quality_profile(df: DataFrame, approx_rsd: float | None = None) -> DataFrame:
    """One row per column: row total, percentage of missing values (NULL, or NaN for floats),
    percentage of duplicate rows (rows equal to an earlier row, NULL matching NULL) and the
    number of distinct non-missing values, exact or - with ``approx_rsd`` - a HyperLogLog++
    estimate with that relative standard deviation. An empty table gives zero counts and
    NULL percentages."""
    return grouped_quality_profile(df, [], approx_rsd)


def grouped_quality_profile(df: DataFrame, by: Sequence[str], approx_rsd: float | None = None) -> DataFrame:
    """``quality_profile`` of every group of ``by``, for the columns other than ``by``;
    duplicates are judged on all columns within the group."""
    by = list(by)
    columns = [c for c in df.columns if c not in by]
    stats = df.groupBy(*by).agg(*_profile_aggs(df, columns))
    profile = _reshape(_with_distinct_rows(df, stats, by), columns, keys=by)
    keys = [*by, "column_name"]
    unique = _unique_values(df, columns, by, approx_rsd).withColumnsRenamed({k: f"__of_{k}" for k in keys})
    joined = profile.join(unique, [F.col(k).eqNullSafe(F.col(f"__of_{k}")) for k in keys], "left")
    return joined.select(
        *by, *[c for c in PROFILE_COLUMNS if c != "unique_values"],
        F.coalesce(F.col("__unique"), F.lit(0)).cast("bigint").alias("unique_values"),
    )


def table_freshness(log: DataFrame, as_of: dt.datetime, max_age_hours: float = 4,
                    name_col: str = "table_name", ts_col: str = "last_update") -> DataFrame:
    """Per table name: the latest update and ``STALE`` when it is strictly older than
    ``as_of - max_age``, otherwise ``FRESH`` - including a table whose updates are all NULL."""
    cutoff = F.lit(as_of).cast("timestamp_ntz") - F.make_dt_interval(secs=F.lit(float(max_age_hours) * 3600))
    return (
        log.groupBy(name_col)
        .agg(F.max(ts_col).alias("last_update"))
        .withColumn(
            "freshness_status",
            F.when(F.col("last_update") < cutoff, F.lit("STALE")).otherwise(F.lit("FRESH")),
        )
    )


def hourly_volume(df: DataFrame, ts_col: str, as_of: dt.datetime, days: int = 7) -> DataFrame:
    """Rows per hour since midnight ``days`` days before ``as_of``'s date, with no upper bound,
    sorted by hour. Hours without rows are absent."""
    start = dt.datetime.combine(as_of.date() - dt.timedelta(days=days), dt.time())
    return (
        df.where(F.col(ts_col) >= F.lit(start).cast("timestamp_ntz"))
        .groupBy(hour_start(F.col(ts_col)).alias("hour"))
        .agg(F.count(F.lit(1)).alias("record_count"))
        .orderBy("hour")
    )


def hourly_counts(df: DataFrame, ts_col: str) -> DataFrame:
    """Rows per hour of ``ts_col`` (NULL excluded), for hours holding at least one row."""
    return (
        df.where(F.col(ts_col).isNotNull())
        .groupBy(hour_start(F.col(ts_col)).alias("hour"))
        .agg(F.count(F.lit(1)).alias("record_count"))
    )


def rolling_anomalies(
    df: DataFrame,
    column: str,
    order_by: Sequence[Column],
    bucket: Column,
    window: int = 24,
    k: float = 3.0,
    partition_by: Sequence[str] = (),
    block_rows: int = 100_000,
) -> DataFrame:
    """Rows lying strictly more than ``k`` sample standard deviations from the mean of the last
    ``window`` rows of their series (the row itself included).

    A frame shorter than ``window`` rows, or holding a NULL value, never flags; neither does a
    constant frame. Adds ``rolling_mean`` and ``rolling_std``.
    """

    def compute(w):
        frame = w.rowsBetween(-(window - 1), 0)
        return {
            "rolling_mean": F.avg(column).over(frame),
            "rolling_std": F.stddev_samp(column).over(frame),
            "__rows": F.count(F.lit(1)).over(frame),
            "__values": F.count(column).over(frame),
            # The mean of equal values can be off by a rounding error, their range cannot.
            "__low": F.min(column).over(frame),
            "__high": F.max(column).over(frame),
        }

    scored = blocked_row_window(df, partition_by, order_by, bucket, window - 1, compute, block_rows)
    flagged = scored.where(
        (F.col("__rows") == window)
        & (F.col("__values") == window)
        & (F.col("__low") < F.col("__high"))
        & (F.abs(F.col(column) - F.col("rolling_mean")) > F.lit(k) * F.col("rolling_std"))
    )
    return flagged.drop("__rows", "__values", "__low", "__high")


def order_volume_anomalies(df: DataFrame, ts_col: str = "created_at", window: int = 24, k: float = 3.0) -> DataFrame:
    """Hours whose row count lies more than ``k`` standard deviations from the mean of a frame
    of that hour and the ``window - 1`` observed hours before it (empty hours do not count)."""
    counts = hourly_counts(df, ts_col)
    flagged = rolling_anomalies(
        counts.withColumn("record_count_d", F.col("record_count").cast("double")),
        "record_count_d",
        [F.col("hour")],
        F.date_trunc("month", F.col("hour")),
        window=window,
        k=k,
    )
    return flagged.select("hour", "record_count", "rolling_mean", "rolling_std")


def hourly_volume_baseline_anomalies(
    spark: SparkSession,
    df: DataFrame,
    ts_col: str,
    train_start: dt.datetime,
    train_weeks: int,
    score_start: dt.datetime,
    score_end: dt.datetime,
    k: float = 3.0,
) -> DataFrame:
    """Hours of ``[score_start, score_end)`` whose count deviates from its hour-of-week baseline.

    Counts per hour (zero for empty hours) over ``train_weeks`` weeks from ``train_start`` give
    each of the 168 hour-of-week slots a mean and sample standard deviation. A scored hour is
    returned when ``|count - mean| > k * std`` strictly; with a zero deviation any difference
    counts.
    """
    train_end = train_start + dt.timedelta(weeks=train_weeks)
    lo, hi = min(train_start, score_start), max(train_end, score_end)
    counts = hourly_counts(
        df.where((F.col(ts_col) >= F.lit(lo).cast("timestamp_ntz")) & (F.col(ts_col) < F.lit(hi).cast("timestamp_ntz"))),
        ts_col,
    )
    n_hours = int((hi - lo).total_seconds() // 3600)
    hours = spark.range(n_hours).select(
        (F.lit(lo).cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("id").cast("int"))).alias("hour")
    )
    series = hours.join(counts, "hour", "left").select(
        "hour", F.coalesce("record_count", F.lit(0)).cast("bigint").alias("record_count")
    )
    slot = ((F.dayofweek("hour") + 5) % 7) * 24 + F.hour("hour")
    series = series.withColumn("slot", slot)
    in_train = (F.col("hour") >= F.lit(train_start).cast("timestamp_ntz")) & (
        F.col("hour") < F.lit(train_end).cast("timestamp_ntz")
    )
    baseline = series.where(in_train).groupBy("slot").agg(
        F.avg("record_count").alias("baseline_mean"), F.stddev_samp("record_count").alias("baseline_std")
    )
    scored = series.where(
        (F.col("hour") >= F.lit(score_start).cast("timestamp_ntz")) & (F.col("hour") < F.lit(score_end).cast("timestamp_ntz"))
    ).join(baseline, "slot")
    return scored.where(
        F.abs(F.col("record_count") - F.col("baseline_mean")) > F.lit(k) * F.col("baseline_std")
    ).select("hour", "record_count", "baseline_mean", "baseline_std")


def approx_percentiles(df: DataFrame, column: str, by: Sequence[str], percentages=(0.5, 0.9, 0.99),
                       accuracy: int = 10000) -> DataFrame:
    """Per group: ``n`` (non-NULL values) and approximate percentiles, each an actual value of
    the group whose rank is within ``n / accuracy`` of the exact rank."""
    pct = F.percentile_approx(column, list(percentages), accuracy)
    names = [f"p{int(round(p * 100))}" for p in percentages]
    stats = df.where(F.col(column).isNotNull()).groupBy(*by).agg(F.count(column).alias("n"), pct.alias("__p"))
    return stats.select(*by, "n", *[F.col("__p")[i].alias(n) for i, n in enumerate(names)])


def approx_hourly_active_users(df: DataFrame, ts_col: str, user_col: str, rsd: float = 0.01) -> DataFrame:
    """Per hour: exact event count and an approximate count of distinct non-NULL users."""
    return df.groupBy(hour_start(F.col(ts_col)).alias("hour")).agg(
        F.count(F.lit(1)).alias("events"), F.approx_count_distinct(user_col, rsd).alias("users")
    )
