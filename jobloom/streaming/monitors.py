"""Topic monitoring jobs. None sets a watermark, because late records must not be dropped."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobloom.functions.lines import is_listing_line
from jobloom.functions.times import SECOND_US, utc_hour
from jobloom.operators.bursts import SPAN_SCHEMA, merge_spans, build_partial_spans
from jobloom.operators.records import value_text
from jobloom.session import create_report_df, session_settings
from jobloom.sources.batches import BatchTable
from jobloom.sources.topics import TopicSource
from jobloom.streaming.runner import RunningJob, RunOptions, TopicJob

_HOURLY_INTAKE_SCHEMA = (
    "hour_start timestamp, records bigint, invalid_records bigint, value_bytes bigint"
)
_BATCH_REPORT_SCHEMA = (
    "batch_no bigint, first_offset bigint, last_offset bigint, input_rows bigint"
)
# One state row per hour needs few state stores, regardless of the cluster's shuffle parallelism.
_SMALL_STATE_CONF = {"spark.sql.shuffle.partitions": "4"}


class HourlyIntake:
    """Persisted hourly counts of records, malformed lines and bytes on the listing topic."""

    def __init__(self, spark: SparkSession, path: str):
        self._hours = BatchTable(spark, path, _HOURLY_INTAKE_SCHEMA)

    def start(self, topic: TopicSource, options: RunOptions) -> RunningJob:
        """Keep one state row per hour, and write the hourly totals that each batch updates.

        Records are aggregated as they are read, so all available files form a single batch.
        """
        if options.reset:
            self._hours.clear()
        records = topic.read_stream(options.max_records)
        hourly_totals = records.groupBy(utc_hour("msg_time").alias("hour_start")).agg(
            F.expr("count(*) AS records"),
            F.count_if(~is_listing_line(value_text())).alias("invalid_records"),
            F.expr("coalesce(sum(octet_length(msg_value)), 0) AS value_bytes"),
        )
        with session_settings(topic.spark, _SMALL_STATE_CONF):
            return RunningJob(hourly_totals, self._store, options)

    def read(self) -> DataFrame:
        return self._hours.read_latest(["hour_start"])

    def _store(self, updated_totals: DataFrame, batch_name: str) -> None:
        # A retried batch must re-execute to commit its state; writing the totals twice is safe.
        self._hours.append(updated_totals)


class TopicBursts:
    """Groups writes to a topic into bursts separated by ``gap_seconds`` of inactivity."""

    def __init__(self, spark: SparkSession, path: str, gap_seconds: float = 3):
        self._spans = BatchTable(spark, path, SPAN_SCHEMA)
        self._gap_us = round(gap_seconds * SECOND_US)

    def start(self, topic: TopicSource, options: RunOptions) -> RunningJob:
        """Store each batch as time spans, so storage does not grow with the record count."""
        if options.reset:
            self._spans.clear()
        return TopicJob(topic, self._store, options)

    def read(self) -> DataFrame:
        """Return the bursts so far; a late record may still merge two of them."""
        return merge_spans(self._spans.read(), self._gap_us)

    def _store(self, records: DataFrame, batch_name: str) -> None:
        self._spans.append(
            build_partial_spans(records, "msg_time", self._gap_us), batch_name
        )


def drain_in_batches(
    topic: TopicSource,
    options: RunOptions,
    handle: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Pass the topic to ``handle`` in batches of ``options.max_records`` and return batch stats."""
    batch_stats = []

    def process_batch(records: DataFrame, batch_name: str) -> None:
        stats = records.selectExpr(
            "min(msg_offset)", "max(msg_offset)", "count(*)"
        ).first()
        if stats[-1]:
            if handle:
                handle(records)
            batch_stats.append((len(batch_stats), *stats))

    TopicJob(topic, process_batch, options).wait()
    return create_report_df(topic.spark, batch_stats, _BATCH_REPORT_SCHEMA)
