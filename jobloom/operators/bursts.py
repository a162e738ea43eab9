"""Sessionization of unkeyed events into bursts separated by a minimum inactivity gap."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobloom.functions.times import DAY_US, period_number

SPAN_SCHEMA = "first_time timestamp, last_time timestamp, records bigint"


def build_partial_spans(events: DataFrame, time_col: str, gap_us: int) -> DataFrame:
    """Pre-aggregate events into one span per tumbling window of ``gap_us``.

    Events in the same window always belong to the same burst.
    """
    return (
        events.groupBy(period_number(time_col, gap_us).alias("cell"))
        .agg(
            F.expr(f"min({time_col}) AS first_time"),
            F.expr(f"max({time_col}) AS last_time"),
            F.expr("count(*) AS records"),
        )
        .drop("cell")
    )


def merge_spans(spans: DataFrame, gap_us: int) -> DataFrame:
    """Merge the output of :func:`build_partial_spans` from any number of batches into bursts.

    Days are merged in parallel. Only the few bursts near day boundaries go through a single task.
    """
    daily_bursts = _merge_adjacent_spans(
        spans.withColumn("part", period_number("first_time", DAY_US)), gap_us
    )
    near_midnight = (
        f"unix_micros(first_time) < part * {DAY_US} + {2 * gap_us} "
        f"OR unix_micros(last_time) >= (part + 1) * {DAY_US} - {gap_us}"
    )
    boundary_bursts = _merge_adjacent_spans(
        daily_bursts.filter(near_midnight).withColumn("part", F.lit(0)), gap_us
    )
    return (
        daily_bursts.filter(f"NOT ({near_midnight})")
        .unionByName(boundary_bursts)
        .drop("part")
    )


def _merge_adjacent_spans(spans: DataFrame, gap_us: int) -> DataFrame:
    window = Window.partitionBy("part").orderBy("first_time")
    max_previous_end = F.max("last_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_count = F.expr(
        f"count_if(unix_micros(first_time) - unix_micros(reached) >= {gap_us})"
    )
    return (
        spans.withColumn("reached", max_previous_end)
        .withColumn("burst", gap_count.over(window))
        .groupBy("part", "burst")
        .agg(
            F.expr("min(first_time) AS first_time"),
            F.expr("max(last_time) AS last_time"),
            F.expr("sum(records) AS records"),
        )
        .drop("burst")
    )
