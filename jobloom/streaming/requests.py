"""Streaming jobs that deduplicate the work topic and detect unanswered requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobloom import schemas
from jobloom.functions.times import HOUR_US, period_number
from jobloom.operators.joins import skew_join, prefilter_by_keys
from jobloom.operators.records import parse_work_items
from jobloom.operators.throttle import throttle
from jobloom.sources.batches import BatchTable
from jobloom.sources.topics import Topic, TopicSource
from jobloom.streaming.runner import Checkpoint, RunningJob, RunOptions, TopicJob

_REQUEST_SCHEMA = "msg_offset bigint, msg_time timestamp, url string"
_SERVED_SCHEMA = "url string, period bigint, first_us bigint, last_us bigint"


def start_request_deduplication(
    source: TopicSource, target: Topic, options: RunOptions, wait_hours: float = 24
) -> RunningJob:
    """Forward a request only if it is at least ``wait_hours`` after its key was last forwarded."""
    if wait_hours <= 0:
        raise ValueError("wait_hours must be positive")
    checkpoint = Checkpoint(source.spark, options.checkpoint, options.reset)
    if options.reset:
        target.recreate()
    forwarded = checkpoint.memory("forwarded", schemas.RECORD_SCHEMA)

    def forward_batch(records: DataFrame, batch_name: str) -> None:
        records = records.dropna(subset=["msg_key", "msg_value"])
        history = prefilter_by_keys(forwarded.read(), records, ["msg_key"])
        last_forwarded = history.groupBy("msg_key").agg(
            F.expr("max(msg_time) AS last_passed")
        )
        deduplicated = throttle(records, last_forwarded, round(wait_hours * HOUR_US))
        target.forward(forwarded.append(deduplicated, batch_name), batch_name)

    return TopicJob(source, forward_batch, options, checkpoint)


class UnansweredRequests:
    """Tracks requests whose URL was not successfully fetched within ``timeout_hours``.

    A stream-stream outer join would drop late rows, delay the latest requests and pair every
    request for a hot URL with every fetch of it. Instead, fetches are aggregated to their first and
    last timestamp per URL and period. A request is flagged immediately, and the flag is retracted
    if a matching fetch arrives later.
    """

    def __init__(self, spark: SparkSession, path: str, timeout_hours: float = 1):
        self._flagged = BatchTable(spark, f"{path}/flagged", _REQUEST_SCHEMA)
        self._withdrawn = BatchTable(spark, f"{path}/withdrawn", _REQUEST_SCHEMA)
        self._patience_us = round(timeout_hours * HOUR_US)

    def start(
        self, topic: TopicSource, attempts: DataFrame, options: RunOptions
    ) -> RunningJob:
        """Consume the work topic and a stream of fetch attempts; either may lag by any amount.

        All available files from both sources form a single batch.
        """
        checkpoint = Checkpoint(topic.spark, options.checkpoint, options.reset)
        if options.reset:
            self._flagged.clear()
            self._withdrawn.clear()
        served = checkpoint.memory("served", _SERVED_SCHEMA)

        def update_flags(events: DataFrame, batch_name: str) -> None:
            newly_served = served.append(
                self._reduced(events.filter("is_fetch")), batch_name
            )
            if self._flagged.batch_paths():
                answered = self._select(self.read(), newly_served, answered=True)
                self._withdrawn.append(answered, batch_name)
            requests = events.filter("NOT is_fetch")
            all_served = prefilter_by_keys(served.read(), requests, ["url"])
            self._flagged.append(
                self._select(requests, all_served, answered=False), batch_name
            )

        requests = parse_work_items(topic.read_stream(options.max_records)).filter(
            "url IS NOT NULL"
        )
        fetches = attempts.filter("html IS NOT NULL")
        events = requests.selectExpr(
            "msg_offset", "msg_time", "url", "false AS is_fetch"
        ).union(fetches.selectExpr("CAST(NULL AS bigint)", "fetched_at", "url", "true"))
        return RunningJob(events, update_flags, options, checkpoint)

    def read(self) -> DataFrame:
        join_keys = ["msg_offset", "msg_time", "url"]
        return self._flagged.read().join(self._withdrawn.read(), join_keys, "left_anti")

    def _reduced(self, fetches: DataFrame) -> DataFrame:
        period = period_number("msg_time", self._patience_us).alias("period")
        return fetches.groupBy("url", period).agg(
            F.expr("unix_micros(min(msg_time)) AS first_us"),
            F.expr("unix_micros(max(msg_time)) AS last_us"),
        )

    def _select(
        self, requests: DataFrame, served: DataFrame, answered: bool
    ) -> DataFrame:
        """Filter requests by whether they were answered within the timeout.

        The timeout is one period long, so only the last fetch in the request's period and the first
        fetch in the next period need to be checked.
        """
        buckets = (
            served.selectExpr("*", "explode(array(0, 1)) AS ahead")
            .groupBy(F.expr("struct(url, period - ahead AS period) AS slot"))
            .agg(
                F.expr("max(last_us) FILTER (WHERE ahead = 0) AS last_here"),
                F.expr("min(first_us) FILTER (WHERE ahead = 1) AS first_ahead"),
            )
        )
        bucket = F.struct(
            "url", period_number("msg_time", self._patience_us).alias("period")
        )
        requested_us = F.unix_micros("msg_time")
        deadline_us = requested_us + self._patience_us
        is_answered = (F.col("last_here") >= requested_us) | (
            F.col("first_ahead") <= deadline_us
        )
        return (
            skew_join(
                requests.withColumn("slot", bucket),
                buckets,
                "slot",
                spread_by="msg_offset",
            )
            .filter(F.coalesce(is_answered, F.lit(False)) == answered)
            .select("msg_offset", "msg_time", "url")
        )
