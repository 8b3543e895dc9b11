"""Staging and mart models of the order and customer star schema.

Each model is a function from DataFrames to a DataFrame, so a pipeline composes one logical plan
that Catalyst optimizes as a whole. Aggregations happen before joins: the customer dimension
joins one pre-aggregated row per customer, never the raw order rows, so the hot guest-checkout
customer costs one row in the join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.functions import month_start
from lakeshore.operators.windows import blocked_row_window

#: Order tiers: above the first bound is high value, above the second medium, otherwise low.
HIGH_VALUE_ABOVE = 1000
MEDIUM_VALUE_ABOVE = 500
ORDER_TIERS = ("high_value", "medium_value", "low_value")

#: Columns of the raw order extract, in order.
RAW_ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    "order_date",
    "status",
    "amount",
    "created_at",
    "updated_at",
    "_etl_loaded_at",
)

#: The fields that decide which version of an order is the latest, most significant first.
ORDER_VERSION_ORDER = ("updated_at", "_etl_loaded_at", "created_at", "status", "amount", "order_date")


def stg_orders(raw_orders: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Staged orders: the raw columns with ``order_date`` as a date and ``amount`` in cents.

    Nothing is filtered, renamed or deduplicated. The decimal cast rounds half away from zero;
    with ANSI mode on, an amount too large for ``decimal(10,2)`` fails the job rather than
    turning into NULL. A missing ``_etl_loaded_at`` column is filled with ``as_of``.
    """
    loaded = (
        F.col("_etl_loaded_at")
        if "_etl_loaded_at" in raw_orders.columns
        else F.lit(as_of or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)).cast("timestamp_ntz")
    )
    return raw_orders.select(
        F.col("order_id"),
        F.col("customer_id"),
        F.to_date("order_date").alias("order_date"),
        F.col("status"),
        F.col("amount").cast("decimal(10,2)").alias("amount"),
        F.col("created_at"),
        F.col("updated_at"),
        loaded.alias("_etl_loaded_at"),
    )


def stg_customers(raw_customers: DataFrame) -> DataFrame:
    """Staged customers: the four columns the marts read, unchanged."""
    return raw_customers.select("customer_id", "email", "first_name", "last_name")


def order_tier(amount) -> F.Column:
    """``high_value`` above 1000, ``medium_value`` above 500, otherwise (NULL too) ``low_value``."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    return (
        F.when(amount > HIGH_VALUE_ABOVE, F.lit("high_value"))
        .when(amount > MEDIUM_VALUE_ABOVE, F.lit("medium_value"))
        .otherwise(F.lit("low_value"))
    )


def fct_orders(staged_orders: DataFrame) -> DataFrame:
    """Order facts: one row per staged order with its order month and value tier."""
    return staged_orders.select(
        "order_id",
        "customer_id",
        "order_date",
        "status",
        "amount",
        month_start(F.col("order_date")).alias("order_month"),
        order_tier("amount").alias("order_tier"),
    )


def customer_orders(staged_orders: DataFrame) -> DataFrame:
    """Per customer (NULL forming one group): number of orders of any status and summed amount."""
    return staged_orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("amount").alias("lifetime_value"),
    )


def dim_customers(staged_customers: DataFrame, staged_orders: DataFrame) -> DataFrame:
    """Customer dimension: every staged customer row with its order count and lifetime value.

    Orders are aggregated per customer first; the left join then keeps every customer row
    (repeats included) and sets missing totals to zero. Orders with a NULL or unknown customer
    drop out.
    """
    totals = customer_orders(staged_orders.where(F.col("customer_id").isNotNull()))
    joined = staged_customers.join(totals, on="customer_id", how="left")
    return joined.select(
        "customer_id",
        "email",
        "first_name",
        "last_name",
        F.coalesce(F.col("total_orders"), F.lit(0).cast("bigint")).alias("total_orders"),
        F.coalesce(F.col("lifetime_value"), F.lit(0).cast("decimal(20,2)")).alias("lifetime_value"),
    )


def monthly_order_tiers(facts: DataFrame) -> DataFrame:
    """Orders, summed amount and distinct buyers per order month and value tier."""
    return facts.groupBy("order_month", "order_tier").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("amount").alias("amount"),
        F.count_distinct("customer_id").alias("customers"),
    )


def latest_version(df: DataFrame, key: str, order_cols, columns=None) -> DataFrame:
    """One row per non-NULL ``key``: the row greatest in ``order_cols`` (NULL lowest in each).

    Computed as ``max`` of a struct whose leading fields are the ordering columns, which Spark
    aggregates partially on every map task, so a hot key costs one row per task in the shuffle.
    """
    columns = list(columns or df.columns)
    rest = [c for c in columns if c not in order_cols and c != key]
    packed = F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order_cols)], *[F.col(c) for c in rest])
    best = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(packed).alias("v"))
    out = [F.col(key)]
    for c in columns:
        if c == key:
            continue
        if c in order_cols:
            out.append(F.col(f"v.o{list(order_cols).index(c)}").alias(c))
        else:
            out.append(F.col(f"v.{c}").alias(c))
    return best.select(*out)


def dedup_raw_orders(raw_orders: DataFrame) -> DataFrame:
    """The latest version of every order in a repeatedly loaded extract."""
    return latest_version(raw_orders, "order_id", ORDER_VERSION_ORDER, RAW_ORDER_COLUMNS)


def current_order_status(status_log: DataFrame) -> DataFrame:
    """Current status per order from its change log.

    The status and time come from the last change with a non-NULL status (ordered by
    ``changed_at``, then ``change_id``); ``n_changes`` counts distinct changes, NULL statuses
    included. Orders that never had a non-NULL status are left out.
    """
    last = F.max(
        F.when(
            F.col("status").isNotNull(),
            F.struct(F.col("changed_at").alias("t"), F.col("change_id").alias("c"), F.col("status").alias("s")),
        )
    )
    return (
        status_log.groupBy("id")
        .agg(last.alias("last"), F.count_distinct("change_id").alias("n_changes"))
        .where(F.col("last").isNotNull())
        .select("id", F.col("last.s").alias("status"), F.col("last.t").alias("changed_at"), "n_changes")
    )


def customer_snapshot_scd2(raw_customers: DataFrame, block_rows: int = 100_000) -> DataFrame:
    """Type-2 history of each customer's email and name.

    Rows of one customer are ordered by ``updated_at`` and then the tracked values (NULL
    first); a row opens a new version when its values differ from the previous row's, NULL
    equal to NULL. Each version is valid from its first row's ``updated_at`` until the next
    version starts. Both steps use windows over blocks of ``block_rows`` rows, so no
    customer's history has to fit one task.
    """
    tracked = ["email", "first_name", "last_name"]
    rows = raw_customers.where(F.col("customer_id").isNotNull() & F.col("updated_at").isNotNull())
    order = [F.col("updated_at").asc(), *[F.col(c).asc_nulls_first() for c in tracked]]
    bucket = F.date_trunc("minute", F.col("updated_at"))

    def previous(w):
        cols = {"__first": F.lag(F.lit(1)).over(w).isNull()}
        cols.update({f"__prev_{c}": F.lag(c).over(w) for c in tracked})
        return cols

    with_prev = blocked_row_window(rows, ["customer_id"], order, bucket, 1, previous, block_rows)
    unchanged = F.lit(True)
    for c in tracked:
        unchanged = unchanged & F.col(c).eqNullSafe(F.col(f"__prev_{c}"))
    starts = with_prev.where(F.col("__first") | ~unchanged).select("customer_id", *tracked, "updated_at")
    versions = blocked_row_window(
        starts, ["customer_id"], order, bucket, lookback=0, lookahead=1, block_rows=block_rows,
        compute=lambda w: {"version": (F.col("__pos") + 1).cast("bigint"), "valid_to": F.lead("updated_at").over(w)},
    )
    return versions.select(
        "customer_id", "version", *tracked, F.col("updated_at").alias("valid_from"), "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )
