"""Golden customer records: one row for all identities of a customer, with the best value of each field."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.operators.analytics import cents
from lakeshore.operators.marts import dedup_raw_orders

#: Fields that survive a merge each on their own.
MERGED_FIELDS = ("email", "first_name", "last_name")


def golden_customers(raw_customers: DataFrame, raw_orders: DataFrame, clusters: DataFrame) -> DataFrame:
    """One record per cluster of customer identities.

    ``clusters`` maps every ``customer_id`` to its ``cluster_id``. Each merged field is the latest non-NULL value
    among the cluster's rows: greatest ``updated_at`` (NULL lowest), then ``customer_id``, then text.
    Orders count in their latest version and are summed per customer before they meet the clusters.
    """
    latest = lambda field: F.max(F.when(F.col(field).isNotNull(), F.struct("updated_at", "customer_id", F.col(field).alias("value"))))
    # Fields are reduced per customer first: one identity may hold a large share of all rows.
    customers = raw_customers.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(*[latest(f).alias(f) for f in MERGED_FIELDS])
    orders = dedup_raw_orders(raw_orders).where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum(cents(F.col("amount"))).alias("value")
    )
    return (
        customers.join(clusters, "customer_id").join(orders, "customer_id", "left").groupBy("cluster_id").agg(
            F.array_sort(F.collect_list("customer_id")).alias("customer_ids"), *[F.max(f).alias(f) for f in MERGED_FIELDS],
            F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("total_orders"),
            F.coalesce(F.sum("value"), F.lit(0)).cast("decimal(20,2)").alias("lifetime_value"),
        )
        .select("cluster_id", "customer_ids", *[F.col(f"{f}.value").alias(f) for f in MERGED_FIELDS], "total_orders", "lifetime_value")
    )
