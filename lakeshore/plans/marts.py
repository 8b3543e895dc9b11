"""Mart queries: staging models, facts, the customer dimension and order histories."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore import session
from lakeshore.operators import incremental, marts
from lakeshore.sources import lake
from lakeshore.sources.tables import read_table


def _staged_orders(spark: SparkSession, root: str) -> DataFrame:
    return marts.stg_orders(read_table(spark, root, "raw_orders"))


def _staged_customers(spark: SparkSession, root: str) -> DataFrame:
    return marts.stg_customers(read_table(spark, root, "raw_customers"))


def stg_orders(spark: SparkSession, root: str) -> DataFrame:
    """Staged orders: raw columns with a date and a cent amount."""
    session.configure(spark)
    return _staged_orders(spark, root)


def stg_customers(spark: SparkSession, root: str) -> DataFrame:
    """Staged customers: the four columns the marts read."""
    session.configure(spark)
    return _staged_customers(spark, root)


def fct_orders(spark: SparkSession, root: str) -> DataFrame:
    """Order facts with order month and value tier."""
    session.configure(spark)
    return marts.fct_orders(_staged_orders(spark, root))


def customer_orders(spark: SparkSession, root: str) -> DataFrame:
    """Order count and summed amount per customer of the staged orders."""
    session.configure(spark)
    return marts.customer_orders(_staged_orders(spark, root))


def dim_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customer dimension with order counts and lifetime values."""
    session.configure(spark)
    return marts.dim_customers(_staged_customers(spark, root), _staged_orders(spark, root))


def monthly_order_tiers(spark: SparkSession, root: str) -> DataFrame:
    """Orders, amount and buyers per month and value tier."""
    session.configure(spark)
    return marts.monthly_order_tiers(marts.fct_orders(_staged_orders(spark, root)))


def dedup_raw_orders(spark: SparkSession, root: str) -> DataFrame:
    """Latest version of every order in the raw extract."""
    session.configure(spark)
    return marts.dedup_raw_orders(read_table(spark, root, "raw_orders"))


def current_order_status(spark: SparkSession, root: str) -> DataFrame:
    """Current status of every order from its change log."""
    session.configure(spark)
    return marts.current_order_status(read_table(spark, root, "order_status_log"))


def customer_snapshot_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 history of customer emails and names."""
    session.configure(spark)
    return marts.customer_snapshot_scd2(read_table(spark, root, "raw_customers"))



def incremental_fct_orders(spark: SparkSession, root: str,
                           cutoffs: tuple = (dt.datetime(2026, 1, 1), dt.datetime(2026, 3, 1))) -> DataFrame:
    """Order facts maintained incrementally: raw load batches (by ``_etl_loaded_at``, NULL first)
    are merged run by run into a persistent table, the latest version of every order winning.

    Each run takes the batches loaded before the next cutoff (the last run takes the rest), as
    consecutive scheduled runs would.
    """
    session.configure(spark)
    raw = read_table(spark, root, "raw_orders")
    target = f"{session.work_dir(spark, 'incremental_fct_orders')}/deltas"
    loaded = F.col("_etl_loaded_at")
    bounds = [None, *cutoffs, None]
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = loaded.isNull() if lo is None else loaded >= F.lit(lo).cast("timestamp_ntz")
        if lo is None and hi is not None:
            cond = cond | (loaded < F.lit(hi).cast("timestamp_ntz"))
        elif hi is not None:
            cond = cond & (loaded < F.lit(hi).cast("timestamp_ntz"))
        incremental.merge_batches(raw.where(cond), target, "order_id", marts.ORDER_VERSION_ORDER,
                                  "_etl_loaded_at", marts.RAW_ORDER_COLUMNS)
    current = incremental.read_merged(spark, target, raw.schema, "order_id", marts.ORDER_VERSION_ORDER)
    return marts.fct_orders(marts.stg_orders(current))


#: Models of the order and customer marts: name, layer and how each is published.
MODELS = (
    ("stg_orders", "staging", "view"),
    ("stg_customers", "staging", "view"),
    ("fct_orders", "marts", "table"),
    ("dim_customers", "marts", "table"),
)


def publish_models(raw_orders: DataFrame, raw_customers: DataFrame, location: str,
                   database: str = "marts") -> dict[str, DataFrame]:
    """Publish the four models under their own names - staging as views, marts as tables of
    ``database`` rebuilt under ``location`` - each built from the published objects it depends on.
    Returns the published models by name."""
    spark = raw_orders.sparkSession
    lake.materialize(spark, marts.stg_orders(raw_orders), "stg_orders", "staging")
    lake.materialize(spark, marts.stg_customers(raw_customers), "stg_customers", "staging")
    staged_orders, staged_customers = spark.table("stg_orders"), spark.table("stg_customers")
    lake.materialize(spark, marts.fct_orders(staged_orders), "fct_orders", "marts", f"{location}/fct_orders", database)
    lake.materialize(spark, marts.dim_customers(staged_customers, staged_orders), "dim_customers", "marts",
                     f"{location}/dim_customers", database)
    return {name: spark.table(name if kind == "view" else f"{database}.{name}") for name, _, kind in MODELS}


def materialize_model(spark: SparkSession, root: str) -> DataFrame:
    """Publish every model by its layer and report the rows read back from each."""
    session.configure(spark)
    models = publish_models(read_table(spark, root, "raw_orders"), read_table(spark, root, "raw_customers"),
                            session.work_dir(spark, "marts"))
    rows = [(m, layer, kind, models[m].count()) for m, layer, kind in MODELS]
    return spark.createDataFrame(rows, "model string, layer string, materialization string, row_count bigint")


def customer_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Customers grouped transitively by shared normalized email."""
    session.configure(spark)
    customers = read_table(spark, root, "raw_customers").where(F.col("customer_id").isNotNull())
    email = F.lower(F.regexp_replace(F.col("email"), r"^\s+|\s+$", ""))
    links = customers.select("customer_id", F.when(email != "", email).alias("email_key"))
    labels = incremental.connected_components(
        links, "customer_id", "email_key", nodes=customers.select("customer_id")
    )
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "component").select(
        "customer_id", F.col("component").alias("cluster_id"), "cluster_size"
    )


# Reference SQL over the raw tables, for checking the queries above on another engine. --------

STG_ORDERS_SQL = """
SELECT order_id, customer_id, CAST(order_date AS DATE) AS order_date, status,
       CAST(amount AS DECIMAL(10,2)) AS amount, created_at, updated_at, _etl_loaded_at
FROM raw_orders
"""

STG_CUSTOMERS_SQL = """
SELECT customer_id, email, first_name, last_name FROM raw_customers
"""

FCT_ORDERS_SQL = f"""
WITH stg_orders AS ({STG_ORDERS_SQL})
SELECT order_id, customer_id, order_date, status, amount,
       CAST(date_trunc('month', order_date) AS TIMESTAMP) AS order_month,
       CASE WHEN amount > 1000 THEN 'high_value' WHEN amount > 500 THEN 'medium_value'
            ELSE 'low_value' END AS order_tier
FROM stg_orders
"""

CUSTOMER_ORDERS_SQL = f"""
WITH stg_orders AS ({STG_ORDERS_SQL})
SELECT customer_id, count(*) AS total_orders, CAST(sum(amount) AS DECIMAL(20,2)) AS lifetime_value
FROM stg_orders GROUP BY customer_id
"""

DIM_CUSTOMERS_SQL = f"""
WITH stg_orders AS ({STG_ORDERS_SQL}), stg_customers AS ({STG_CUSTOMERS_SQL}),
customer_orders AS (
    SELECT customer_id, count(*) AS total_orders, sum(amount) AS lifetime_value
    FROM stg_orders WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT c.customer_id, c.email, c.first_name, c.last_name,
       coalesce(o.total_orders, 0) AS total_orders,
       CAST(coalesce(o.lifetime_value, 0) AS DECIMAL(20,2)) AS lifetime_value
FROM stg_customers c LEFT JOIN customer_orders o ON c.customer_id = o.customer_id
"""

MONTHLY_ORDER_TIERS_SQL = f"""
WITH fct_orders AS ({FCT_ORDERS_SQL})
SELECT order_month, order_tier, count(*) AS orders, CAST(sum(amount) AS DECIMAL(20,2)) AS amount,
       count(DISTINCT customer_id) AS customers
FROM fct_orders GROUP BY order_month, order_tier
"""

DEDUP_RAW_ORDERS_SQL = """
SELECT order_id, customer_id, order_date, status, amount, created_at, updated_at, _etl_loaded_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY order_id
        ORDER BY updated_at DESC NULLS LAST, _etl_loaded_at DESC NULLS LAST, created_at DESC NULLS LAST,
                 status DESC NULLS LAST, amount DESC NULLS LAST, order_date DESC NULLS LAST) AS rn
    FROM raw_orders WHERE order_id IS NOT NULL) t
WHERE rn = 1
"""

CURRENT_ORDER_STATUS_SQL = """
WITH ranked AS (
    SELECT id, status, changed_at,
           row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) AS rn
    FROM order_status_log WHERE status IS NOT NULL),
changes AS (SELECT id, count(DISTINCT change_id) AS n_changes FROM order_status_log GROUP BY id)
SELECT r.id, r.status, r.changed_at, c.n_changes
FROM ranked r JOIN changes c ON r.id = c.id
WHERE r.rn = 1
"""

CUSTOMER_SNAPSHOT_SCD2_SQL = """
WITH rows AS (
    SELECT customer_id, email, first_name, last_name, updated_at,
           row_number() OVER w AS rn,
           lag(email) OVER w AS p_email, lag(first_name) OVER w AS p_first, lag(last_name) OVER w AS p_last
    FROM raw_customers
    WHERE customer_id IS NOT NULL AND updated_at IS NOT NULL
    WINDOW w AS (PARTITION BY customer_id ORDER BY updated_at, email NULLS FIRST,
                 first_name NULLS FIRST, last_name NULLS FIRST)),
starts AS (
    SELECT * FROM rows
    WHERE rn = 1 OR email IS DISTINCT FROM p_email OR first_name IS DISTINCT FROM p_first
          OR last_name IS DISTINCT FROM p_last)
SELECT customer_id,
       row_number() OVER v AS version, email, first_name, last_name, updated_at AS valid_from,
       lead(updated_at) OVER v AS valid_to, lead(updated_at) OVER v IS NULL AS is_current
FROM starts
WINDOW v AS (PARTITION BY customer_id ORDER BY updated_at, email NULLS FIRST,
             first_name NULLS FIRST, last_name NULLS FIRST)
"""

INCREMENTAL_FCT_ORDERS_SQL = f"""
WITH latest AS ({DEDUP_RAW_ORDERS_SQL}), stg_orders AS (
    SELECT order_id, customer_id, CAST(order_date AS DATE) AS order_date, status,
           CAST(amount AS DECIMAL(10,2)) AS amount FROM latest)
SELECT order_id, customer_id, order_date, status, amount,
       CAST(date_trunc('month', order_date) AS TIMESTAMP) AS order_month,
       CASE WHEN amount > 1000 THEN 'high_value' WHEN amount > 500 THEN 'medium_value'
            ELSE 'low_value' END AS order_tier
FROM stg_orders
"""

MATERIALIZE_MODEL_SQL = """
SELECT 'stg_orders' AS model, 'staging' AS layer, 'view' AS materialization, count(*) AS row_count FROM raw_orders
UNION ALL SELECT 'stg_customers', 'staging', 'view', count(*) FROM raw_customers
UNION ALL SELECT 'fct_orders', 'marts', 'table', count(*) FROM raw_orders
UNION ALL SELECT 'dim_customers', 'marts', 'table', count(*) FROM raw_customers
"""

CUSTOMER_IDENTITY_CLUSTERS_SQL = r"""
WITH RECURSIVE nodes AS (
    SELECT DISTINCT customer_id FROM raw_customers WHERE customer_id IS NOT NULL),
links AS (
    SELECT DISTINCT customer_id, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email_key
    FROM raw_customers WHERE customer_id IS NOT NULL AND email IS NOT NULL),
pairs AS (
    SELECT DISTINCT a.customer_id AS x, b.customer_id AS y
    FROM links a JOIN links b ON a.email_key = b.email_key WHERE a.email_key <> ''),
reach(x, y) AS (
    SELECT x, y FROM pairs
    UNION
    SELECT r.x, p.y FROM reach r JOIN pairs p ON r.y = p.x),
clusters AS (SELECT x, min(y) AS cluster_id, count(DISTINCT y) AS cluster_size FROM reach GROUP BY x)
SELECT n.customer_id, coalesce(c.cluster_id, n.customer_id) AS cluster_id,
       coalesce(c.cluster_size, 1) AS cluster_size
FROM nodes n LEFT JOIN clusters c ON n.customer_id = c.x
"""
