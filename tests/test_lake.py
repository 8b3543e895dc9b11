"""Lake sinks and sources: round trips, day reruns, appends, partitions, exports and crawls."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from lakeshore.plans import lake as lake_plans
from lakeshore.plans import quality
from lakeshore.sources import lake

LANDED = "order_id bigint, customer_id bigint, status string, total_amount decimal(12,2), created_at string, ds string, source_file string"


def _landed(spark, rows):
    return spark.createDataFrame(rows, LANDED)


def test_daily_rerun_replaces_only_its_day(spark, scratch_dir):
    day1 = [(1, 1, "pending", None, None, "2026-03-01", "raw/2026-03-01/a.parquet")] * 2
    day2 = [(2, 1, "pending", None, None, "2026-03-02", "raw/2026-03-02/a.parquet")]
    df = _landed(spark, day1 + day2)
    target = f"{scratch_dir}/processed"
    lake.daily_partition_etl(df, target)
    lake.daily_partition_etl(df, target, days=["2026-03-02"])
    lake.daily_partition_etl(df, target, days=["2026-03-02"], transform=lambda d: d.withColumn("status", F.lit("x")))
    back = lake.read_day_partitioned(spark, target, df.schema)
    assert sorted((r.order_id, r.status) for r in back.collect()) == [(1, "pending"), (1, "pending"), (2, "x")]


def test_bulk_append_adds_rows_again(spark, scratch_dir):
    df = _landed(spark, [(1, 1, "pending", None, None, "2026-03-01", "raw/2026-03-01/a.parquet")])
    lake.bulk_append_load(df, "append_case", f"{scratch_dir}/t")
    lake.bulk_append_load(df, "append_case", f"{scratch_dir}/t")
    assert spark.table("append_case").count() == 2


def test_external_table_keeps_partition_text(spark, scratch_dir):
    rows = [(dt.datetime(2026, 3, 3), "u1", "click", float("nan"), None, "2026", "3", "03"),
            (dt.datetime(2026, 3, 3), None, "click", None, ("web", None, "s"), "2026", "03", "03")]
    schema = ("timestamp timestamp_ntz, user_id string, event_type string, value double, "
              "metadata struct<source:string,version:string,session_id:string>, year string, month string, day string")
    df = spark.createDataFrame(rows, schema)
    table = lake.external_partitioned_table(spark, df, "ext_case", f"{scratch_dir}/ext")
    back = sorted(table.collect(), key=lambda r: r.month)
    assert [r.month for r in back] == ["03", "3"]
    assert math.isnan(back[1].value) and back[1].metadata is None
    assert back[0].metadata.source == "web"
    assert len(spark.sql("SHOW PARTITIONS ext_case").collect()) == 2
    assert lake.partition_preview(table, "2026", "3", "03", 10).count() == 1


def test_csv_export_keeps_spaces_and_case(spark, scratch_dir):
    spark.createDataFrame([("a ",), ("a",), ("A",), ("a",)], "event_type string").createOrReplaceTempView("ev_case")
    _, back = lake.adhoc_query_export(spark, "SELECT event_type, count(*) AS events FROM ev_case GROUP BY event_type",
                                      f"{scratch_dir}/query-results")
    assert sorted((r.event_type, r.events) for r in back.collect()) == [("A", 1), ("a", 2), ("a ", 1)]


def test_arrival_check_counts_matching_files_only(spark):
    keys = ["raw/2026-03-01/a.parquet", "raw/2026-03-01/b.PARQUET", "raw/2026-03-01/c.parquet.tmp",
            "raw/2026-03-01/", "raw/2026-03-01/sub/d.parquet", "raw/2026-03-02/.x.crc", "processed/2026-03-02/a.parquet"]
    objects = spark.createDataFrame([(k,) for k in keys], "key string")
    got = {r.prefix: (r.file_count, r.ready) for r in lake.arrival_check(
        objects, ["2026-03-01", "2026-03-02"], "*.parquet").collect()}
    assert got == {"raw/2026-03-01/": (1, True), "raw/2026-03-02/": (0, False)}


def test_scan_parquet_prefix_reads_real_files(spark, scratch_dir):
    df = _landed(spark, [(1, 1, "p", None, None, "2026-03-01", "x")])
    df.write.parquet(f"{scratch_dir}/raw/2026-03-01")
    df.write.mode("append").parquet(f"{scratch_dir}/raw/2026-03-01")
    assert lake.scan_parquet_prefix(spark, scratch_dir, "raw/2026-03-01/").count() == 2
    assert lake.scan_parquet_prefix(spark, scratch_dir, "raw/2026-03-01/", "none-*.parquet", df.schema).count() == 0
    listing = lake.list_objects(spark, scratch_dir)
    assert listing.where(F.col("key").startswith("raw/2026-03-01/part-")).count() >= 2


def test_prefix_union_over_days_is_the_table(spark, data_root):
    folder = f"{data_root}/sf0.01"
    landed = spark.read.parquet(f"{folder}/landed_orders.parquet")
    days = [r.ds for r in landed.select("ds").distinct().collect()]
    total = sum(lake_plans.scan_parquet_prefix(spark, folder, d, "*").count() for d in days)
    assert total == landed.count()


def test_crawl_marks_vanished_partitions(spark):
    before = spark.createDataFrame([("curated/t/ds=2026-03-01/a.parquet", 5), ("curated/t/ds=2026-03-02/a.parquet", 7)],
                                   "key string, size bigint").withColumn("last_modified", F.current_timestamp())
    after = before.where(F.col("key").contains("03-02")).unionByName(
        spark.createDataFrame([("curated/t/ds=2026-03-03/a.parquet", 9)], "key string, size bigint")
        .withColumn("last_modified", F.current_timestamp()))
    changes = {r.partition: r.status for r in lake.evolve_catalog(lake.crawl_listing(before),
                                                                   lake.crawl_listing(after)).collect()}
    assert changes == {"ds=2026-03-01": "deprecated", "ds=2026-03-02": "active", "ds=2026-03-03": "new"}


def test_validation_history_matches_per_day_runs(spark, data_root):
    folder = f"{data_root}/sf0.01"
    history = {r.run_name: (r.evaluated, r.successful, r.failed, r.success)
               for r in quality.validation_history(spark, folder).collect()}
    one_day = quality.validate_partition(spark, folder, "2026-03-02").collect()
    assert history["fact_orders_validation_2026-03-02"] == (
        5, sum(r.success for r in one_day), sum(not r.success for r in one_day), all(r.success for r in one_day))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approximate_results_within_bounds(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    exact = {r.column_name: r.unique_values for r in quality.quality_profile(spark, folder).collect()}
    for r in quality.approx_quality_profile(spark, folder).collect():
        e = exact[r.column_name]
        assert (r.unique_values == 0) if e == 0 else abs(r.unique_values - e) <= 0.05 * e
    facts = spark.read.parquet(f"{folder}/raw_orders.parquet")
    from lakeshore.operators import marts

    amounts = marts.fct_orders(marts.stg_orders(facts)).where(F.col("amount").isNotNull())
    groups = {}
    for r in amounts.select("order_month", "amount").collect():
        groups.setdefault(r.order_month, []).append(r.amount)
    for r in quality.approx_amount_percentiles(spark, folder).collect():
        values = sorted(groups[r.order_month])
        n = len(values)
        assert r.n == n
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            rank = math.ceil(q * n)
            lo = values.index(est) + 1
            hi = n - values[::-1].index(est)
            assert lo <= rank + 0.01 * n and hi >= rank - 0.01 * n


def test_crawl_registers_tables_and_evolves_them(spark, scratch_dir):
    from lakeshore.sources import catalog

    zone = f"{scratch_dir}/curated"
    base = spark.createDataFrame([(1, "a", "2026-03-01"), (2, "b", "2026-03-01"), (3, "c", "2026-03-02")],
                                 "id bigint, name string, ds string")
    base.write.partitionBy("ds").parquet(f"{zone}/orders")
    spark.createDataFrame([(1,)], "x bigint").write.parquet(f"{zone}/flat")
    counts = {(r.table_name, r.partition): r.row_count for r in catalog.crawl_zone(spark, zone, "curated_db").collect()}
    assert counts == {("orders", "ds=2026-03-01"): 2, ("orders", "ds=2026-03-02"): 1, ("flat", ""): 1}
    # A new day arrives with an extra column; the catalog also lists a day that has no files.
    spark.createDataFrame([(4, "d", 9.5)], "id bigint, name string, score double") \
        .write.parquet(f"{zone}/orders/ds=2026-03-03")
    spark.sql("ALTER TABLE curated_db.orders ADD PARTITION (ds='2026-02-28')")
    expected = {"": "active", "ds=2026-02-28": "deprecated", "ds=2026-03-01": "active", "ds=2026-03-02": "active", "ds=2026-03-03": "new"}
    for _ in range(3):  # every later crawl still reports the vanished day
        found = catalog.crawl_again(spark, zone, "curated_db").collect()
        assert {r.partition: r.status for r in found} == expected
        assert {r.partition for r in found if not r.row_count} == {"ds=2026-02-28"}
        expected["ds=2026-03-03"] = "active"
    table = spark.table("curated_db.orders")
    assert sorted((r.id, r.score) for r in table.collect()) == [(1, None), (2, None), (3, None), (4, 9.5)]
    assert spark.table("curated_db.crawled_partitions").where("status = 'deprecated'").count() == 1
    assert len(spark.sql("SHOW PARTITIONS curated_db.orders").collect()) == 4


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_discovered_partitions_hold_the_given_rows(spark, data_root, scale):
    found = lake_plans.discover_tables(spark, f"{data_root}/{scale}").collect()
    for name, keys in (("landed_orders", ["ds"]), ("dashboard_metrics", ["year", "month", "day"])):
        given = spark.read.parquet(f"{data_root}/{scale}/{name}.parquet")
        expected = {"/".join(f"{k}={r[k]}" for k in keys): r["count"] for r in given.groupBy(*keys).count().collect()}
        own = [r for r in found if r.table_name == name]
        assert {r.partition.replace("__HIVE_DEFAULT_PARTITION__", "None"): r.row_count for r in own} == expected
        assert own[0].column_names == [c for c in given.columns if c not in keys]
        table = spark.table(f"discovered.{name}").select(given.columns)
        assert table.dtypes == given.dtypes and table.count() == given.count()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_crawl_job_follows_the_growing_listing(spark, data_root, scale):
    from lakeshore.plans import jobs

    found = {r.partition: r for r in jobs.catalog_crawl_job(spark, f"{data_root}/{scale}").collect()}
    objects = spark.read.parquet(f"{data_root}/{scale}/lake_objects.parquet")
    days = {f"modified_day={r[0]}": r["count"] for r in objects.groupBy(F.to_date("last_modified")).count().collect()}
    assert {p: r.row_count for p, r in found.items()} == days
    assert {p for p, r in found.items() if r.status == "new"} == {max(days)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_partition_preview_returns_rows_of_the_partition(spark, data_root, scale):
    from collections import Counter

    folder = f"{data_root}/{scale}"
    events = spark.read.parquet(f"{folder}/dashboard_metrics.parquet")
    part = events.where((F.col("year") == "2026") & (F.col("month") == "03") & (F.col("day") == "15"))

    def key(r):
        return tuple(repr(v) for v in r)

    available = Counter(key(r) for r in part.collect())
    got = Counter(key(r) for r in lake_plans.partition_preview(spark, folder).collect())
    assert sum(got.values()) == min(10, sum(available.values()))
    assert all(available[k] >= n for k, n in got.items())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_hourly_active_users_within_bounds(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    events = spark.read.parquet(f"{folder}/dashboard_metrics.parquet")
    exact = {r.hour: (r.events, r.users) for r in events.groupBy(
        F.date_trunc("hour", "timestamp").cast("timestamp_ntz").alias("hour")).agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users")).collect()}
    got = {r.hour: (r.events, r.users) for r in quality.approx_hourly_active_users(spark, folder).collect()}
    assert got.keys() == exact.keys()
    for hour, (events_n, users) in exact.items():
        assert got[hour][0] == events_n
        assert (got[hour][1] == 0) if users == 0 else abs(got[hour][1] - users) <= 0.05 * users


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_listing_crawl_matches_a_plain_walk(spark, data_root, scale):
    import re

    import pyarrow.parquet as pq

    folder = f"{data_root}/{scale}"
    objects = pq.read_table(f"{folder}/lake_objects.parquet").to_pylist()
    expected = {}
    for o in objects:
        key = o["key"]
        name = key.rsplit("/", 1)[-1]
        if key.endswith("/") or name.startswith((".", "_")) or key.endswith((".tmp", ".crc")):
            continue
        folders = key.split("/")[:-1]
        parts = [i for i, seg in enumerate(folders) if re.fullmatch(r"[^/=]+=[^/]*|\d{4}-\d{2}-\d{2}", seg)]
        first = parts[0] if parts else len(folders)
        table = "/".join(folders[: max(first, 1)])
        partition = "/".join(seg if "=" in seg else f"ds={seg}" for seg in (folders[first:] if parts else []))
        n, b = expected.get((key.split("/")[0], table, partition), (0, 0))
        expected[(key.split("/")[0], table, partition)] = (n + 1, b + (o["size"] or 0))
    got = {(r.zone, r.table_path, r.partition): (r.objects, r.bytes)
           for r in lake_plans.listed_tables(spark, folder).collect()}
    assert got == expected


def test_marts_publish_into_the_environment_database(spark, scratch_dir):
    df = spark.createDataFrame([(1,)], "x bigint")
    database = lake.model_database("dev", "marts")
    assert lake.materialize(spark, df, "env_case", "marts", f"{scratch_dir}/t", database) == "table"
    assert lake.materialize(spark, df, "env_case", "marts", f"{scratch_dir}/t", database) == "table"
    assert spark.table("dev_marts.env_case").count() == 1
    assert lake.materialize(spark, df, "env_view_case", "staging") == "view"
    assert spark.table("env_view_case").count() == 1
