"""Marts for finance and marketing: restated month revenue, customer cohorts and the purchase funnel.

Each mart first shrinks its events to one row per entity and period, combined on the map side. What is
ordered or joined afterwards is small for every entity: an order has one row per month of loading, a
customer one per month of ordering, a visitor one per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.operators.marts import ORDER_VERSION_ORDER, dedup_raw_orders


def cents(amount: Column) -> Column:
    """An amount rounded half away from zero to cents; NULL counts as 0."""
    return F.coalesce(F.round(amount, 2), F.lit(0)).cast("decimal(20,2)")


def month_of(time: Column) -> Column:
    """The first day of the month of ``time``."""
    return F.trunc(F.to_date(time), "month")


def month_close_restatement(raw_orders: DataFrame, close_day: int = 5) -> DataFrame:
    """Revenue of each month as it stood at month close and as it is known now.

    A month closes at the start of day ``close_day`` (1 to 28) of the next month, and sees the versions of
    an order that were loaded before; those without a load time are always seen. In either view, the
    latest version of an order counts, in the month of its date, if its status is ``completed``.
    """
    if not 1 <= close_day <= 28:
        raise ValueError("close_day must be a day that every month has: 1 to 28")
    # All versions loaded between two closes become visible together, so only the latest of them matters.
    loaded = F.col("_etl_loaded_at") - F.expr(f"INTERVAL {close_day - 1} DAY")
    seen_by = F.coalesce(month_of(loaded), F.lit("0001-01-01").cast("date"))
    version = F.struct(*ORDER_VERSION_ORDER)
    versions = (
        raw_orders.where(F.col("order_id").isNotNull())
        .groupBy("order_id", seen_by.alias("seen_by")).agg(F.max(version).alias("version"))
    )
    by_close = Window.partitionBy("order_id").orderBy("seen_by")
    kept = versions.select(
        "seen_by", F.lead("seen_by").over(by_close).alias("replaced_by"), F.max("version").over(by_close).alias("version")
    )
    counted = kept.where("version.status = 'completed' AND version.order_date IS NOT NULL").select(
        "seen_by", "replaced_by", month_of(F.col("version.order_date")).alias("order_month"), cents(F.col("version.amount")).alias("amount")
    )
    is_current = F.col("replaced_by").isNull()
    at_close = (F.col("seen_by") <= F.col("order_month")) & (is_current | (F.col("order_month") < F.col("replaced_by")))
    revenue = lambda view: F.coalesce(F.sum(F.when(view, F.col("amount"))), F.lit(0)).cast("decimal(20,2)")
    return (
        counted.where(is_current | at_close).groupBy("order_month").agg(
            F.count_if(at_close).alias("closed_orders"), revenue(at_close).alias("closed_revenue"),
            F.count_if(is_current).alias("current_orders"), revenue(is_current).alias("current_revenue"),
        )
        .withColumn("restatement", (F.col("current_revenue") - F.col("closed_revenue")).cast("decimal(20,2)"))
    )


def customer_retention_cohorts(raw_orders: DataFrame) -> DataFrame:
    """Customers by the month of their first order, and how many of them order in each later month.

    Orders count in their latest version, whatever their status; those without a customer or date don't.
    """
    orders = dedup_raw_orders(raw_orders).where("customer_id IS NOT NULL AND order_date IS NOT NULL")
    monthly = orders.groupBy("customer_id", month_of(F.col("order_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum(cents(F.col("amount"))).alias("amount")
    )
    with_cohort = monthly.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    number = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    cohorts = with_cohort.groupBy("cohort_month", number.cast("bigint").alias("month_number")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("orders").alias("orders"), F.sum("amount").cast("decimal(20,2)").alias("amount")
    )
    # Every customer of a cohort orders in month 0, so that is its size.
    size = F.max("customers").over(Window.partitionBy("cohort_month"))
    return cohorts.select("cohort_month", "month_number", "customers", (F.col("customers") / size).alias("retention"), "orders", "amount")


def purchase_funnel(events: DataFrame) -> DataFrame:
    """Visitors of each day, and how many fill a cart and then purchase within 24 hours.

    A visit starts with a user's first page view of a day. Later steps are matched per user and day, so a
    user with a large share of all events is spread over as many tasks as there are days.
    """
    step = F.lower(F.trim("event_type"))
    steps = events.where(F.col("user_id").isNotNull()).select("user_id", step.alias("step"), F.col("timestamp").alias("at"))
    visits = (
        steps.where("step = 'page_view'").groupBy("user_id", F.to_date("at").alias("event_date")).agg(F.min("at").alias("started_at"))
    )

    def next_step(earlier: DataFrame, name: str, after: str) -> DataFrame:
        """Per visit the first event of this step, at or after the column ``after``."""
        # An event can belong to the visit of its own day or of the day before.
        own = F.to_date("at")
        later = steps.where(F.col("step") == name).select("user_id", "at", F.explode(F.array(own, F.date_sub(own, 1))).alias("event_date"))
        in_time = (F.col("at") >= F.col(after)) & (F.col("at") < F.col("started_at") + F.expr("INTERVAL 24 HOUR"))
        return (
            earlier.join(later, ["user_id", "event_date"]).where(in_time)
            .groupBy("user_id", "event_date", "started_at").agg(F.min("at").alias(name))
        )

    carted = next_step(visits, "add_to_cart", "started_at")
    purchased = next_step(carted, "purchase", "add_to_cart")
    daily = lambda found, name: found.groupBy("event_date").agg(F.count(F.lit(1)).alias(name))
    count = lambda name: F.coalesce(name, F.lit(0).cast("bigint"))
    return (
        daily(visits, "visitors").join(daily(carted, "carted"), "event_date", "left").join(daily(purchased, "purchased"), "event_date", "left")
        .select(
            "event_date", "visitors", count("carted").alias("carted"), count("purchased").alias("purchased"),
            (count("purchased") / F.col("visitors")).alias("conversion"),
        )
    )
