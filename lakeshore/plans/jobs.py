"""End-to-end jobs: daily ingestion, four-hourly transformation and quality runs, catalog crawl.

Jobs compose the operators into ordered steps; scheduling and retries are the caller's. Each
step's output is written before the next step reads it, and a job that finds its input missing
stops before loading anything. Only verdicts, counts and small readiness flags reach the driver.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore import session
from lakeshore.operators import checks, expectations, marts, metrics, profiling
from lakeshore.plans import DEFAULT_AS_OF
from lakeshore.plans import marts as mart_plans
from lakeshore.plans import quality as quality_plans
from lakeshore.plans.lake import write_partitioned
from lakeshore.sources import catalog, lake
from lakeshore.sources.tables import read_table

VALIDATION_COLUMNS = (
    "run_name string, expectation_type string, column_name string, element_count bigint, "
    "missing_count bigint, unexpected_count bigint, unexpected_percent double, success boolean, "
    "suite_success boolean"
)


def _ready(objects: DataFrame, days, glob: str, template: str) -> bool:
    checked = lake.arrival_check(objects, days, glob, template)
    return bool(checked.agg(F.min(F.col("ready").cast("int"))).first()[0])


def ingestion_job(spark: SparkSession, root: str, ds: str = "2026-03-02", work: str | None = None) -> DataFrame:
    """Check that the day's files arrived, process and load the day, validate it.

    Steps: arrival check of ``raw/{ds}/`` in the object listing; the day's landed rows written as
    the processed day (replacing only that day); the processed day loaded into the order fact
    table (replacing only that day's load); the orders suite evaluated on exactly those rows and
    its results stored under ``fact_orders_validation_{ds}``. Returns the five verdict rows, or
    no rows when the day is not ready.
    """
    session.configure(spark)
    work = work or session.work_dir(spark, "ingestion")
    if not _ready(read_table(spark, root, "lake_objects"), [ds], "*.parquet", "raw/{ds}/"):
        return spark.createDataFrame([], VALIDATION_COLUMNS)
    landed = read_table(spark, root, "landed_orders")
    day = landed.where(F.col("ds") == ds)
    lake.daily_partition_etl(day, f"{work}/processed/orders", days=[ds])
    processed = lake.read_day_partitioned(spark, f"{work}/processed/orders", landed.schema).where(F.col("ds") == ds)
    lake.daily_partition_etl(processed.select(*landed.columns), f"{work}/warehouse/fact_orders", days=[ds])
    loaded = lake.read_day_partitioned(spark, f"{work}/warehouse/fact_orders", landed.schema).where(F.col("ds") == ds)
    verdicts = expectations.validate_partition(loaded.select(*landed.columns), ds, expectations.ORDERS_SUITE)
    run_name = f"fact_orders_validation_{ds}"
    (
        verdicts.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_name")
        .parquet(f"{work}/validations")
    )
    stored = spark.read.schema(verdicts.schema).parquet(f"{work}/validations").where(F.col("run_name") == run_name)
    return stored.select(*verdicts.columns)


#: The declared column checks of the transformation job: relation, check, column.
DECLARED_CHECKS = (
    ("raw.orders", "unique", "order_id"),
    ("raw.orders", "not_null", "order_id"),
    ("raw.orders", "not_null", "customer_id"),
    ("raw.orders", "not_null", "order_date"),
    ("raw.orders", "not_null", "amount"),
    ("raw.orders", "positive_values", "amount"),
    ("raw.customers", "unique", "customer_id"),
    ("raw.customers", "not_null", "customer_id"),
    ("raw.customers", "not_null", "email"),
    ("stg_orders", "unique", "order_id"),
    ("stg_orders", "not_null", "order_id"),
    ("stg_orders", "not_null", "customer_id"),
    ("stg_orders", "relationships", "customer_id"),
    ("stg_orders", "not_null", "amount"),
    ("stg_orders", "positive_values", "amount"),
    ("fct_orders", "unique", "order_id"),
    ("fct_orders", "not_null", "order_id"),
    ("fct_orders", "accepted_values", "order_tier"),
    ("dim_customers", "assert_total_orders_positive", "total_orders"),
)


#: Positivity is judged on the amounts as loaded, before staging rounds them to cents; staged
#: orders have one row per raw order, so their positivity check reads the raw relation.
POSITIVE_AT_SOURCE = {"stg_orders": "raw.orders"}


def run_declared_checks(relations: dict[str, DataFrame], declared=DECLARED_CHECKS,
                        positive_at_source: dict[str, str] | None = None) -> DataFrame:
    """Failures per declared check, ``pass`` or ``fail``.

    The row-level checks of a relation ride along in the grouping of its uniqueness check, so a
    relation is read once for both; accepted values group the one column, and the relationship
    check is a key-reduced anti join.
    """
    spark = next(iter(relations.values())).sparkSession
    positive_at_source = POSITIVE_AT_SOURCE if positive_at_source is None else positive_at_source
    declared = [
        (positive_at_source.get(r, r), c, col, r) if c == "positive_values" else (r, c, col, r)
        for r, c, col in declared
    ]
    def condition(check: str, col: str):
        if check == "not_null":
            return F.col(col).isNull()
        if check == "positive_values":
            return F.col(col) <= 0
        return F.col(col) < 0

    def labelled(shown, check, col, failures):
        return F.struct(F.lit(shown).alias("relation"), F.lit(check).alias("check_name"),
                        F.lit(col).alias("column_name"), failures.alias("failures"))

    parts = []
    for relation in dict.fromkeys(r for r, _, _, _ in declared):
        df = relations[relation]
        row_checks = [(c, col, shown) for r, c, col, shown in declared
                      if r == relation and c in ("not_null", "positive_values", "assert_total_orders_positive")]
        uniques = [(col, shown) for r, c, col, shown in declared if r == relation and c == "unique"]
        counters = [(f"__f{n}", condition(c, col)) for n, (c, col, _shown) in enumerate(row_checks)]
        if uniques:
            # One pass: the uniqueness grouping also carries the row-level failure counters.
            key, shown_key = uniques[0]
            per_value = df.groupBy(F.col(key).alias("__k")).agg(
                F.count(F.lit(1)).alias("__c"), *[F.count_if(cond).alias(name) for name, cond in counters])
            results = [labelled(shown_key, "unique", key,
                                F.count_if(F.col("__k").isNotNull() & (F.col("__c") > 1)))]
            results += [labelled(shown, c, col, F.coalesce(F.sum(f"__f{n}"), F.lit(0)))
                        for n, (c, col, shown) in enumerate(row_checks)]
            parts.append(per_value.agg(F.array(*results).alias("a")).select(F.inline("a")))
            for col, shown in uniques[1:]:
                parts.append(checks.check_unique(df, col).agg(F.count(F.lit(1)).alias("failures")).select(
                    F.inline(F.array(labelled(shown, "unique", col, F.col("failures"))))))
        elif row_checks:
            results = [labelled(shown, c, col, F.count_if(cond))
                       for (c, col, shown), (_name, cond) in zip(row_checks, counters)]
            parts.append(df.agg(F.array(*results).alias("a")).select(F.inline("a")))
        for r, c, col, shown in declared:
            if r != relation:
                continue
            if c == "accepted_values":
                failures = checks.check_accepted_values(df, col, marts.ORDER_TIERS).agg(
                    F.count(F.lit(1)).alias("failures"))
            elif c == "relationships":
                failures = checks.check_relationships(df, col, relations["stg_customers"], "customer_id").agg(
                    F.count(F.lit(1)).alias("failures"))
            else:
                continue
            parts.append(failures.select(F.inline(F.array(labelled(shown, c, col, F.col("failures"))))))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    order = spark.createDataFrame([(shown, c, col, i) for i, (_r, c, col, shown) in enumerate(declared)],
                                  "relation string, check_name string, column_name string, pos int")
    return (
        result.join(F.broadcast(order), ["relation", "check_name", "column_name"])
        .orderBy("pos")
        .select("relation", "check_name", "column_name", F.col("failures").cast("bigint").alias("failures"),
                F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail")).alias("status"))
    )


def transformation_job(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Check that source files arrived, load the raw tables, build the models, run the checks.

    Returns one row per declared check; no rows when no source file has arrived.
    """
    session.configure(spark)
    work = work or session.work_dir(spark, "transformation")
    objects = read_table(spark, root, "lake_objects")
    arrived = objects.where(F.col("key").rlike(r"^raw/[^/]+/[^/]*\.parquet$")).limit(1).count() > 0
    if not arrived:
        return spark.createDataFrame([], "relation string, check_name string, column_name string, "
                                         "failures bigint, status string")
    raw = {}
    for name in ("raw_orders", "raw_customers"):
        lake.materialize(spark, read_table(spark, root, name), name, "raw", f"{work}/raw/{name}", "raw")
        raw[name] = spark.table(f"raw.{name}")
    models = mart_plans.publish_models(raw["raw_orders"], raw["raw_customers"], f"{work}/marts")
    relations = {"raw.orders": raw["raw_orders"], "raw.customers": raw["raw_customers"], **models}
    return run_declared_checks(relations)


def quality_job(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF,
                work: str | None = None) -> DataFrame:
    """Build the models, validate orders, keep the results, check freshness, emit metric points.

    Every run has an id, and returns its own two metric points. Each step saves its points (and its
    duration as a ``ProcessingTime`` point) as soon as it ends, so the alarms see a failing verdict
    even if a later step stops the job.
    """
    session.configure(spark)
    work = work or session.work_dir(spark, "quality")
    run_id = uuid.uuid4().hex

    def save(df: DataFrame, name: str) -> DataFrame:
        df.withColumn("run_id", F.lit(run_id)).write.mode("append").parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}").where(F.col("run_id") == run_id).drop("run_id")

    def save_duration(stage: str, started: float) -> None:
        save(metrics.processing_time_points(spark, {stage: time.monotonic() - started}, as_of), "metric_points")

    started = time.monotonic()
    mart_plans.publish_models(read_table(spark, root, "raw_orders"), read_table(spark, root, "raw_customers"), f"{work}/marts")
    save_duration("dbt", started)

    started = time.monotonic()
    verdicts = expectations.validate_suite(read_table(spark, root, "landed_orders"), expectations.ORDERS_SUITE)
    named = verdicts.withColumn("suite_name", F.lit(expectations.ORDERS_SUITE.name)).withColumn(
        "run_name", F.lit(f"orders_suite_{as_of:%Y%m%dT%H%M%S}"))
    save(metrics.failed_tests_point(save(named, "validations"), as_of), "metric_points")
    freshness = profiling.table_freshness(read_table(spark, root, "data_freshness_log"), as_of, 4)
    checked = save(freshness.withColumn("checked_at", F.lit(as_of).cast("timestamp_ntz")), "freshness")
    points = save(metrics.stale_data_point(checked, as_of), "metric_points")
    save_duration("quality_checks", started)
    return points.where(F.col("namespace") == "DataQuality")


def catalog_crawl_job(spark: SparkSession, root: str) -> DataFrame:
    """Keep the catalog of a growing zone current: the bucket listing, published by day of change.

    The first crawl registers the table that it infers from the files. After the last day has arrived, the
    next one adds what is new. Returns every partition with its status, rows and columns.
    """
    session.configure(spark)
    zone, database = session.work_dir(spark, "crawled-zone"), f"crawled_{uuid.uuid4().hex[:10]}"
    objects = read_table(spark, root, "lake_objects").withColumn("modified_day", F.to_date("last_modified").cast("string"))
    last = objects.agg(F.max("modified_day")).first()[0]
    for arrived in (F.col("modified_day") < last, F.col("modified_day") == last):
        write_partitioned(objects.where(arrived), f"{zone}/lake_objects", "modified_day")
        found = catalog.crawl_again(spark, zone, database)
    return found


# Reference SQL over the raw tables, for checking the jobs above on another engine. ------------

_STG = """(SELECT order_id, customer_id, CAST(order_date AS DATE) AS order_date, status,
           CAST(amount AS DECIMAL(10,2)) AS amount FROM raw_orders)"""
_FCT = f"""(SELECT order_id, CASE WHEN amount > 1000 THEN 'high_value' WHEN amount > 500 THEN 'medium_value'
                ELSE 'low_value' END AS order_tier FROM {_STG})"""


def _check_sql(relation: str, check: str, column: str, failures: str, pos: int) -> str:
    return (f"SELECT {pos} AS pos, '{relation}' AS relation, '{check}' AS check_name, '{column}' AS column_name, "
            f"CAST(({failures}) AS BIGINT) AS failures")


def _unique_sql(source: str, column: str) -> str:
    return (f"SELECT count(*) FROM (SELECT {column} FROM {source} WHERE {column} IS NOT NULL "
            f"GROUP BY {column} HAVING count(*) > 1)")


TRANSFORMATION_JOB_SQL = "SELECT relation, check_name, column_name, failures, " \
    "CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM (" + " UNION ALL ".join([
        _check_sql("raw.orders", "unique", "order_id", _unique_sql("raw_orders", "order_id"), 0),
        _check_sql("raw.orders", "not_null", "order_id", "SELECT count_if(order_id IS NULL) FROM raw_orders", 1),
        _check_sql("raw.orders", "not_null", "customer_id", "SELECT count_if(customer_id IS NULL) FROM raw_orders", 2),
        _check_sql("raw.orders", "not_null", "order_date", "SELECT count_if(order_date IS NULL) FROM raw_orders", 3),
        _check_sql("raw.orders", "not_null", "amount", "SELECT count_if(amount IS NULL) FROM raw_orders", 4),
        _check_sql("raw.orders", "positive_values", "amount", "SELECT count_if(amount <= 0) FROM raw_orders", 5),
        _check_sql("raw.customers", "unique", "customer_id", _unique_sql("raw_customers", "customer_id"), 6),
        _check_sql("raw.customers", "not_null", "customer_id",
                   "SELECT count_if(customer_id IS NULL) FROM raw_customers", 7),
        _check_sql("raw.customers", "not_null", "email", "SELECT count_if(email IS NULL) FROM raw_customers", 8),
        _check_sql("stg_orders", "unique", "order_id", _unique_sql(_STG, "order_id"), 9),
        _check_sql("stg_orders", "not_null", "order_id", f"SELECT count_if(order_id IS NULL) FROM {_STG}", 10),
        _check_sql("stg_orders", "not_null", "customer_id", f"SELECT count_if(customer_id IS NULL) FROM {_STG}", 11),
        _check_sql("stg_orders", "relationships", "customer_id",
                   f"SELECT count(*) FROM {_STG} o WHERE customer_id IS NOT NULL AND NOT EXISTS "
                   f"(SELECT 1 FROM raw_customers c WHERE c.customer_id = o.customer_id)", 12),
        _check_sql("stg_orders", "not_null", "amount", f"SELECT count_if(amount IS NULL) FROM {_STG}", 13),
        _check_sql("stg_orders", "positive_values", "amount", "SELECT count_if(amount <= 0) FROM raw_orders", 14),
        _check_sql("fct_orders", "unique", "order_id", _unique_sql(_STG, "order_id"), 15),
        _check_sql("fct_orders", "not_null", "order_id", f"SELECT count_if(order_id IS NULL) FROM {_STG}", 16),
        _check_sql("fct_orders", "accepted_values", "order_tier",
                   f"SELECT count(DISTINCT order_tier) FROM {_FCT} "
                   f"WHERE order_tier NOT IN ('high_value', 'medium_value', 'low_value')", 17),
        _check_sql("dim_customers", "assert_total_orders_positive", "total_orders", "SELECT 0", 18),
    ]) + ") ORDER BY pos"


#: The quality job returns the data-quality metric points, the same rows as the metric query.
QUALITY_JOB_SQL = quality_plans.QUALITY_METRIC_POINTS_SQL

#: The ingestion job's verdicts: the day's suite results, only when its files have arrived.
INGESTION_JOB_SQL = (
    "SELECT * FROM (" + quality_plans.VALIDATE_PARTITION_SQL + ") v WHERE EXISTS ("
    "SELECT 1 FROM lake_objects WHERE regexp_matches(key, '^raw/2026-03-02/[^/]*\\.parquet$'))"
)
