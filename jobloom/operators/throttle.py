"""Per-key throttling: emit a record only after a minimum interval since the last one emitted.

Each decision depends on the previous one, but no task scans a key's records sequentially. Every
record preceding an emitted record has an earlier timestamp, so its successor is the lowest offset
among the records at least one interval later. The successor chain is traversed by pointer doubling.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobloom.operators.chains import find_reachable_nodes
from jobloom.operators.joins import skew_join
from jobloom.operators.running import with_running_aggregates
from jobloom.session import materialize


def throttle(records: DataFrame, history: DataFrame, interval_us: int) -> DataFrame:
    """Throttle topic records by ``msg_key``. ``history`` holds each key's ``last_passed`` time."""
    eligible = (
        skew_join(records, history, "msg_key", spread_by="msg_offset")
        .filter(
            f"coalesce(unix_micros(msg_time) - unix_micros(last_passed) >= {interval_us}, true)"
        )
        .select("msg_offset", "msg_time", "msg_key", "msg_value")
    )
    return _throttle_by_reachability(materialize(eligible), interval_us)


def _throttle_by_reachability(records: DataFrame, interval_us: int) -> DataFrame:
    records = records.withColumn("node", F.struct("msg_key", "msg_offset"))
    # Negate timestamps so that "at or after" maps to the window's preceding rows.
    timeline = records.selectExpr(
        "msg_key",
        "node",
        "explode(array(false, true)) AS asks",
        f"-(unix_micros(msg_time) + if(asks, {interval_us}, 0)) AS countdown",
    )
    with_successors = with_running_aggregates(
        timeline,
        {"msg_offset": (F.min, F.expr("if(asks, NULL, node.msg_offset)"))},
        key=["msg_key"],
        order=["countdown", "asks", "node"],
    )
    edges = with_successors.filter("asks AND msg_offset IS NOT NULL").selectExpr(
        "node AS source", "struct(msg_key, msg_offset) AS target"
    )
    start_node = F.expr("struct(msg_key, min(msg_offset) AS msg_offset) AS node")
    reachable = find_reachable_nodes(records.groupBy("msg_key").agg(start_node), edges)
    return records.join(reachable, "node", "left_semi").drop("node")
