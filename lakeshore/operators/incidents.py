"""Incidents: successive alarm periods joined into one, with the error lines logged while each lasted.

Alarm periods start and end on multiples of five minutes. Error lines are counted per five minutes first, so
an incident meets a few counts through an equality join, however many lines there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.functions import period_start
from lakeshore.operators.monitoring import FAILED_TESTS_ALARM, STALE_DATA_ALARM

#: Seconds that divide the period of every alarm.
SLOT_SECONDS = 300


def alarm_incidents(alarms: DataFrame, periods: dict[str, int]) -> DataFrame:
    """The longest runs of ``ALARM`` periods of which each starts when the one before ends.

    ``alarms`` has ``alarm_name, window_start, value, state``; ``periods`` gives the seconds of each alarm's
    period. An ``OK`` period, or one without a row, ends an incident. The window holds one row for each
    period of an alarm, which time bounds, not the number of metric points.
    """
    seconds = F.create_map(*[F.lit(v) for item in periods.items() for v in item])[F.col("alarm_name")]
    active = alarms.where("state = 'ALARM'").withColumn("ends", F.col("window_start") + F.make_dt_interval(secs=seconds.cast("decimal(18,6)")))
    by_time = Window.partitionBy("alarm_name").orderBy("window_start")
    opens = ~F.lag("ends").over(by_time).eqNullSafe(F.col("window_start"))
    return (
        active.withColumn("opens", opens.cast("int")).withColumn("incident", F.sum("opens").over(by_time))
        .groupBy("alarm_name", "incident").agg(
            F.min("window_start").alias("started_at"), F.max("ends").alias("ended_at"),
            F.count(F.lit(1)).alias("periods"), F.max("value").alias("peak_value"),
        )
        .drop("incident")
    )


def incident_report(alarms: DataFrame, logs: DataFrame, pattern: str = "ERROR") -> DataFrame:
    """Every incident of both data-quality alarms, with its error lines and the log group that has most of them.

    At a tie the smallest log group counts. Without error lines the group is NULL.
    """
    incidents = alarm_incidents(alarms, {name: seconds for name, _, seconds, _, _ in (FAILED_TESTS_ALARM, STALE_DATA_ALARM)})
    slot = F.make_dt_interval(secs=F.lit(SLOT_SECONDS).cast("decimal(18,6)"))
    lines = logs.where(F.col("message").rlike(pattern)).groupBy(
        period_start(F.col("logged_at"), SLOT_SECONDS).alias("slot"), "log_group"
    ).agg(F.count(F.lit(1)).alias("lines"))
    slots = incidents.select("alarm_name", "started_at", F.explode(F.sequence("started_at", F.col("ended_at") - slot, slot)).alias("slot"))
    found = (
        slots.join(lines, "slot").groupBy("alarm_name", "started_at", "log_group").agg(F.sum("lines").alias("lines"))
        .groupBy("alarm_name", "started_at").agg(
            F.sum("lines").alias("error_lines"), F.min(F.struct(-F.col("lines"), "log_group")).alias("worst")
        )
    )
    return incidents.join(found, ["alarm_name", "started_at"], "left").select(
        *incidents.columns, F.coalesce("error_lines", F.lit(0).cast("bigint")).alias("error_lines"),
        F.col("worst.log_group").alias("worst_log_group"),
    )
