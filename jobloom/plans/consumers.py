"""Topic consumption and offset tracking for consumer groups."""

import time
from collections.abc import Callable, Mapping
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobloom import schemas
from jobloom.operators.dedup import last_per_key
from jobloom.operators.joins import skew_join
from jobloom.operators.offsets import (
    Positions,
    filter_before_positions,
    end_positions,
    filter_from_positions,
    offset_ranges,
)
from jobloom.session import create_report_df, scratch
from jobloom.sources.batches import TextOutput
from jobloom.sources.filesystem import Location

# Display format for a record (topic, key, value) and the placeholder for a null key or value.
MESSAGE_FORMAT = "Consumed message from %s, key = %s, value = %s"
MISSING = "None"

_COMMIT_SCHEMA = f"{schemas.TABLES['group_commits']}, partition_no int"
_COMMIT_ORDER = ("committed_at", "commit_id")
_EARLIEST_OFFSET = -(2**63)
_OFFSETS_PER_BLOCK = 1 << 20


class CommitLog:
    """A Parquet-backed log of consumer group offset commits, with one row per partition."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def read(self) -> DataFrame:
        if not Location(self.spark, self.path).exists():
            return create_report_df(self.spark, [], _COMMIT_SCHEMA)
        return self.spark.read.schema(_COMMIT_SCHEMA).parquet(self.path)

    def commit(self, group_name: str, topic_name: str, offsets: Positions) -> None:
        """Commit offsets for the given partitions atomically by writing them as a single file."""
        commit_id, now = time.time_ns(), datetime.now(UTC)
        rows = [
            (commit_id, group_name, topic_name, offset, now, partition)
            for partition, offset in offsets.items()
        ]
        if rows:
            commit_df = create_report_df(self.spark, rows, _COMMIT_SCHEMA).coalesce(1)
            commit_df.write.mode("append").parquet(self.path)


def get_group_offsets(commits: DataFrame) -> DataFrame:
    """Return each group's ``next_offset`` per single-partition topic.

    Uses the latest commit rather than the highest offset, so a group can rewind.
    """
    latest = last_per_key(commits, ["group_name", "topic_name"], _COMMIT_ORDER)
    return latest.select("group_name", "topic_name", "next_offset")


def get_committed_offsets(
    commits: DataFrame, group_name: str, topic_name: str
) -> Positions:
    """Return a group's latest committed offset per partition. A missing partition defaults to 0."""
    group_commits = commits.filter(
        (F.col("group_name") == group_name) & (F.col("topic_name") == topic_name)
    )
    partition_no = (
        F.col("partition_no") if "partition_no" in group_commits.columns else F.lit(0)
    )
    group_commits = group_commits.withColumn("partition_no", F.zeroifnull(partition_no))
    latest = last_per_key(group_commits, ["partition_no"], _COMMIT_ORDER)
    return dict(latest.select("partition_no", "next_offset").collect())


def consume(
    records: DataFrame,
    topic_name: str,
    commit_log: CommitLog,
    group_name: str,
    handle: Callable[[DataFrame], None],
    max_records: int | None = None,
    reset: bool = False,
) -> Positions:
    """Pass the group's unread records to ``handle`` in batches and return the updated offsets.

    Each batch has at most ``max_records`` records across all partitions, and each partition's
    batches are in offset order. Offsets are committed after each batch. Errors propagate, and a
    rerun reprocesses only the failed batch. ``reset`` reads every partition from the beginning.
    """
    offsets = get_committed_offsets(commit_log.read(), group_name, topic_name)
    if reset:
        commit_log.commit(
            group_name, topic_name, dict.fromkeys(offsets, _EARLIEST_OFFSET)
        )
        offsets = {}
    unread, end_offsets = _get_unread_records(records, offsets)
    if not end_offsets:
        return offsets
    with scratch():
        ranges = [None] if max_records is None else offset_ranges(unread, max_records)
        for offset_range in ranges:
            batch = offset_range.of(unread) if offset_range else unread
            with scratch():
                handle(batch)
            commit_log.commit(
                group_name,
                topic_name,
                end_positions(batch) if offset_range else end_offsets,
            )
    return offsets | end_offsets


def format_messages(records: DataFrame, topic_name: str) -> DataFrame:
    """Return ``topic_name``, ``msg_offset`` and a human-readable ``message`` for each record."""
    key, value = (
        F.expr(f"nvl(string({col}), '{MISSING}')") for col in ("msg_key", "msg_value")
    )
    return records.withColumn("topic_name", F.lit(topic_name)).select(
        "topic_name",
        "msg_offset",
        F.format_string(MESSAGE_FORMAT, "topic_name", key, value).alias("message"),
    )


def tail_topic(
    records: DataFrame,
    topic_name: str,
    commits: DataFrame,
    group_name: str,
    output: TextOutput,
    reset: bool = False,
) -> tuple[DataFrame, Positions]:
    """Write the group's unread records as messages and return them with the updated offsets.

    A partition is read from the beginning if it has no commit or ``reset`` is set. Offsets are not
    committed.
    """
    offsets = {} if reset else get_committed_offsets(commits, group_name, topic_name)
    unread, end_offsets = _get_unread_records(records, offsets)
    messages = format_messages(unread, topic_name)
    output.replace(messages.select("message"))
    return messages, offsets | end_offsets


def _get_unread_records(
    records: DataFrame, offsets: Positions
) -> tuple[DataFrame, Positions]:
    """Return unread records and end offsets, pinned so new arrivals are left for the next run."""
    unread = filter_from_positions(records, offsets)
    end_offsets = end_positions(unread)
    return filter_before_positions(unread, end_offsets), end_offsets


def compute_consumer_lag(
    commits: DataFrame, topics: Mapping[str, DataFrame]
) -> DataFrame:
    """Compute each group's unread count and oldest unread timestamp; null for unknown topics.

    To avoid a range join between records and committed offsets, each topic is split into segments
    at those offsets and at fixed block boundaries. Records are counted once per segment, and the
    counts are accumulated in descending offset order.
    """
    offsets = get_group_offsets(commits)
    split_points = offsets.groupBy(_offset_block_key("next_offset")).agg(
        F.expr("collect_set(next_offset) AS cuts")
    )
    records = reduce(
        DataFrame.unionByName,
        (df.withColumn("topic_name", F.lit(name)) for name, df in topics.items()),
    )
    segments = (
        skew_join(
            records.select("*", _offset_block_key("msg_offset")),
            split_points,
            "block",
            spread_by="msg_offset",
        )
        .groupBy(
            "topic_name",
            "block.no",
            F.expr("size(filter(cuts, cut -> cut <= msg_offset))"),
        )
        .agg(
            F.expr("min(msg_offset) AS next_offset"),
            F.expr("count(*) AS records"),
            F.expr("min(msg_time) AS oldest"),
        )
        .select("topic_name", "next_offset", "records", "oldest")
    )
    window = Window.partitionBy("topic_name").orderBy(F.desc("next_offset"))
    lag = F.when(
        F.col("topic_name").isin(*topics), F.zeroifnull(F.sum("records").over(window))
    )
    return (
        offsets.unionByName(segments, allowMissingColumns=True)
        .withColumns({"unread": lag, "oldest_unread": F.min("oldest").over(window)})
        .filter("records IS NULL")
        .drop("records", "oldest")
    )


def _offset_block_key(offset_col: str) -> Column:
    return F.expr(
        f"struct(topic_name, {offset_col} DIV {_OFFSETS_PER_BLOCK} AS no) AS block"
    )
