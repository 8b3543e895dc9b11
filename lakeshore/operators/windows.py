"""Row-count windows over long ordered series without putting a series in one task.

A plain ``Window.partitionBy(series).orderBy(...)`` sends every row of a series to one task;
a monitoring series or a single global series of hourly counts can be a large share of the
data. ``blocked_row_window`` instead:

1. cuts each series into ordered *buckets* (a column such as the minute of the timestamp) and
   counts rows per (series, bucket) - a table aggregated map-side, far smaller than the data;
   buckets should be fine enough that one bucket of the hottest series fits a task;
2. turns the counts into each bucket's starting row index with a window over that small table;
3. numbers the rows inside a bucket with a window partitioned by (series, bucket), giving every
   row its dense position in the series;
4. cuts positions into blocks of ``block_rows``, copies the last ``lookback`` rows of each block
   into the next one as context, and runs the caller's window inside (series, block).

Every row then sees exactly the ``lookback`` rows before it in its series, and no task holds
more than one bucket or one block (plus ``lookback`` context rows).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def dense_positions(
    df: DataFrame, series: Sequence[str], order: Sequence[Column], bucket: Column, nulls_first: bool = True
) -> DataFrame:
    """``df`` plus ``__pos``: the 0-based position of each row in its series under ``order``.

    ``bucket`` must be non-decreasing in ``order`` within a series (for example the day of the
    leading timestamp), with NULL buckets first or last as ``nulls_first`` says. Rows with equal
    ordering values get distinct, arbitrary positions.
    """
    with_bucket = df.withColumn("__bucket", bucket)
    counts = with_bucket.groupBy(*series, "__bucket").agg(F.count(F.lit(1)).alias("__n"))
    bucket_order = F.col("__bucket").asc_nulls_first() if nulls_first else F.col("__bucket").asc_nulls_last()
    cumulative = Window.partitionBy(*series).orderBy(bucket_order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.select(
        *series, "__bucket", F.coalesce(F.sum("__n").over(cumulative), F.lit(0)).alias("__offset")
    )
    in_bucket = Window.partitionBy(*series, "__bucket").orderBy(*order)
    numbered = with_bucket.withColumn("__rn", F.row_number().over(in_bucket) - 1)
    keys = [*series, "__bucket"]
    renamed = offsets.withColumnsRenamed({c: f"__o_{c}" for c in keys})
    joined = numbered.join(renamed, on=[numbered[c].eqNullSafe(renamed[f"__o_{c}"]) for c in keys], how="inner")
    return joined.withColumn("__pos", F.col("__offset") + F.col("__rn")).drop(
        "__offset", "__rn", "__bucket", *[f"__o_{c}" for c in keys]
    )


def blocked_row_window(
    df: DataFrame,
    series: Sequence[str],
    order: Sequence[Column],
    bucket: Column,
    lookback: int,
    compute: Callable[[Window], dict[str, Column]],
    block_rows: int = 100_000,
    lookahead: int = 0,
    nulls_first: bool = True,
) -> DataFrame:
    """Add the columns ``compute(w)`` returns, where ``w`` orders each series and frames can
    reach at most ``lookback`` rows back and ``lookahead`` rows ahead (``rowsBetween``, ``lag``,
    ``lead``). ``compute`` may also use ``__pos``, the row's 0-based position in its series.

    The result has exactly the rows of ``df``, each evaluated over its own series.
    """
    if block_rows <= max(lookback, lookahead):
        raise ValueError("block_rows must exceed lookback and lookahead")
    positioned = dense_positions(df, series, order, bucket, nulls_first)
    block = F.floor(F.col("__pos") / F.lit(block_rows)).cast("bigint")
    offset = F.col("__pos") % F.lit(block_rows)

    def copy(target, own):
        return F.array(F.struct(target.alias("__block"), F.lit(own).alias("__own")))

    none = F.array().cast("array<struct<__block:bigint,__own:boolean>>")
    copies = [copy(block, True)]
    if lookback:
        copies.append(F.when(offset >= F.lit(block_rows - lookback), copy(block + 1, False)).otherwise(none))
    if lookahead:
        copies.append(F.when(offset < F.lit(lookahead), copy(block - 1, False)).otherwise(none))
    # Each row is emitted once for its own block and once more for each neighbouring block
    # whose frames reach it, in a single pass over the numbered rows.
    both = positioned.select(*positioned.columns, F.inline(F.concat(*copies)))
    w = Window.partitionBy(*series, "__block").orderBy("__pos")
    cols = compute(w)
    return both.withColumns(cols).where(F.col("__own")).drop("__block", "__own", "__pos")
