"""Queries on the work topic and its consumers."""

import logging
from collections.abc import Iterator
from functools import partial
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from jobloom.operators.records import parse_work_items
from jobloom.plans import consumers, requests
from jobloom.queries.shared_sql import LATEST_PAGES, WORK_ITEMS
from jobloom.queries.workspace import Workspace
from jobloom.sources.batches import BatchTable, TextOutput
from jobloom.sources.tables import Tables
from jobloom.sources.topics import PartitionedTopic
from jobloom.streaming.monitors import drain_in_batches
from jobloom.streaming.requests import UnansweredRequests, start_request_deduplication

log = logging.getLogger(__name__)

_TOPICS = ("listing_topic", "work_topic")
_RECEIVED = (
    "partition_no int, partition_offset bigint, run_no int, batch_no bigint, msg_key string, "
    "msg_value string"
)
_POSITIONS = """
positions AS (
    SELECT DISTINCT ON (group_name, topic_name) group_name, topic_name, next_offset
    FROM group_commits ORDER BY committed_at DESC, commit_id DESC),
records AS (
    SELECT 'listing_topic' AS topic_name, * FROM listing_topic
    UNION ALL SELECT 'work_topic', * FROM work_topic)"""


def topic_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ``console`` consumer group's unread records in both topics as text messages."""
    workspace = Workspace(spark, data_dir, "tail")
    commits = workspace.tables.read("group_commits")

    def tail(topic_name: str) -> DataFrame:
        records = workspace.tables.read(topic_name)
        output = TextOutput(spark, workspace.path(topic_name))
        messages, offsets = consumers.tail_topic(
            records, topic_name, commits, "console", output
        )
        log.info("reached the positions %s in %s", offsets, topic_name)
        return messages

    return DataFrame.union(*map(tail, _TOPICS))


TOPIC_TAIL_SQL = f"""
WITH {_POSITIONS}
SELECT topic_name, msg_offset,
    'Consumed message from ' || topic_name || ', key = ' || coalesce(decode(msg_key), 'None')
    || ', value = ' || coalesce(decode(msg_value), 'None') AS message
FROM records LEFT JOIN (SELECT * FROM positions WHERE group_name = 'console') USING (topic_name)
WHERE next_offset IS NULL OR msg_offset >= next_offset"""


def consumer_group_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag (unread record count) per consumer group and topic."""
    tables = Tables(spark, data_dir)
    topics = {name: tables.read(name) for name in _TOPICS}
    return consumers.compute_consumer_lag(tables.read("group_commits"), topics)


CONSUMER_GROUP_LAG_SQL = f"""
WITH {_POSITIONS}
SELECT group_name, p.topic_name, next_offset,
    if(p.topic_name IN {_TOPICS}, count(msg_offset), NULL) AS unread, min(msg_time) AS oldest_unread
FROM positions p LEFT JOIN records r ON r.topic_name = p.topic_name AND msg_offset >= next_offset
GROUP BY group_name, p.topic_name, next_offset"""


def rate_limited_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the work topic in batches capped at an eighth of its records, and report each batch."""
    workspace = Workspace(spark, data_dir, "rate-limit")
    topic = workspace.captured_topic("work_topic")
    batch_limit = workspace.share_of("work_topic", 8)
    return drain_in_batches(topic, workspace.options("drain", max_records=batch_limit))


def partitioned_topic_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward the work topic to a four-partition topic in two halves, consuming after each half.

    The first run caps each batch at a quarter of all records. The second resumes from the consumer
    group's committed offsets, with a cap of a sixth. Returns each record with its run and batch
    number.
    """
    workspace = Workspace(spark, data_dir, "partitions")
    topic = PartitionedTopic(spark, workspace.path("topics/work_topic"), partitions=4)
    commit_log = consumers.CommitLog(spark, workspace.path("group_commits"))
    received_table = BatchTable(spark, workspace.path("received"), _RECEIVED)

    def append_batch(
        run_no: int, batch_numbers: Iterator[int], batch: DataFrame
    ) -> None:
        batch_exprs = f"{run_no} AS run_no", f"{next(batch_numbers)}L AS batch_no"
        offset_exprs = "msg_partition AS partition_no", "msg_offset AS partition_offset"
        message_exprs = "string(msg_key) AS msg_key", "string(msg_value) AS msg_value"
        received_table.append(
            batch.selectExpr(*offset_exprs, *batch_exprs, *message_exprs)
        )

    for run_no, records, num_batches in zip(
        (1, 2), workspace.halves_of("work_topic"), (4, 6)
    ):
        topic.forward(records)
        handler = partial(append_batch, run_no, count())
        batch_limit = workspace.share_of("work_topic", num_batches)
        offsets = consumers.consume(
            topic.read(), "work_topic", commit_log, "reader", handler, batch_limit
        )
        log.info("run %d reached the positions %s", run_no, offsets)
    return received_table.read()


def echo_page(url: str) -> str:
    """Return a stub page that echoes the URL, for dry runs. Rejects non-HTTPS URLs."""
    if not url.startswith("https://"):
        raise ValueError(f"not a secure address: {url!r}")
    return f"<html><body>{url}</body></html>"


def fetch_with_user_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a fetch function, here :func:`echo_page`, to every request exactly once."""
    return requests.fetch_records(Tables(spark, data_dir).read("work_topic"), echo_page)


FETCH_WITH_USER_FUNCTION_SQL = f"""
WITH {WORK_ITEMS}
SELECT msg_offset, fingerprint, url,
    CASE WHEN url IS NULL THEN 'skipped' WHEN url LIKE 'https://%' THEN 'fetched'
        ELSE 'failed' END AS outcome,
    if(outcome = 'fetched', '<html><body>' || url || '</body></html>', NULL) AS posting,
    sha256(posting) AS posting_fingerprint
FROM items"""


def work_topic_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest record per key to a new topic, so that a replay fetches each job once."""
    workspace = Workspace(spark, data_dir, "compact-topic")
    return requests.compact_topic(
        workspace.tables.read("work_topic"), workspace.empty_topic("compacted")
    )


WORK_TOPIC_COMPACT_SQL = f"""
WITH {WORK_ITEMS}
SELECT DISTINCT ON (fingerprint) fingerprint, url, msg_offset, msg_time,
    count(*) OVER (PARTITION BY fingerprint) - 1 AS superseded
FROM items WHERE fingerprint IS NOT NULL ORDER BY msg_offset DESC"""


def requeue_lost_work(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requeue pending jobs that are missing from the work topic, and return the new records."""
    workspace = Workspace(spark, data_dir, "requeue")
    topic = workspace.empty_topic("work_topic")
    topic.forward(workspace.tables.read("work_topic"))
    return requests.requeue_lost(workspace.tables.read("jobs"), topic)


REQUEUE_LOST_WORK_SQL = f"""
WITH {WORK_ITEMS}
SELECT fingerprint AS msg_key, url AS msg_value
FROM jobs ANTI JOIN items USING (fingerprint, url) WHERE posting IS NULL"""


def work_page_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the latest archived page for each request."""
    tables = Tables(spark, data_dir)
    return requests.lookup_archived_pages(
        tables.read("work_topic"), tables.read("posting_pages")
    )


WORK_PAGE_LOOKUP_SQL = f"""
WITH {WORK_ITEMS}, {LATEST_PAGES}
SELECT msg_offset, url, fetch_id, strlen(html) AS page_bytes, sha256(html) AS posting_fingerprint
FROM items LEFT JOIN latest_pages USING (url)"""


def work_queue_waste(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count needed, duplicate, already fetched, unknown-key and invalid requests per day."""
    tables = Tables(spark, data_dir)
    return requests.summarize_redundant_requests(
        tables.read("work_topic"), tables.read("jobs")
    )


WORK_QUEUE_WASTE_SQL = f"""
WITH {WORK_ITEMS},
classes AS (
    SELECT make_timestamp(epoch_us(msg_time))::DATE AS msg_date,
        coalesce(fingerprint <> '' AND items.url <> '', false) AS usable,
        CASE WHEN NOT usable THEN 'unusable' WHEN jobs.url IS NULL THEN 'unknown'
            WHEN posting IS NOT NULL THEN 'fetched'
            WHEN msg_offset = min(msg_offset) OVER (PARTITION BY fingerprint, usable) THEN 'needed'
            ELSE 'repeated' END AS class
    FROM items LEFT JOIN jobs USING (fingerprint))
SELECT msg_date, count(*) AS records, count(*) FILTER (class = 'unusable') AS unusable,
    count(*) FILTER (class = 'unknown') AS unknown_key,
    count(*) FILTER (class = 'fetched') AS already_fetched,
    count(*) FILTER (class = 'needed') AS needed, count(*) FILTER (class = 'repeated') AS repeated
FROM classes GROUP BY msg_date"""


def request_fetch_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latency from each request to the next successful fetch of its URL."""
    tables = Tables(spark, data_dir)
    return requests.compute_fetch_latency(
        tables.read("work_topic"), tables.read("posting_pages")
    )


REQUEST_FETCH_LATENCY_SQL = f"""
WITH {WORK_ITEMS},
answers AS (
    SELECT url, fetched_at, min(fetch_id) AS fetch_id
    FROM posting_pages WHERE html IS NOT NULL GROUP BY ALL)
SELECT msg_offset, fetch_id, epoch_us(fetched_at) - epoch_us(msg_time) AS wait_us
FROM items ASOF LEFT JOIN answers ON answers.url = items.url AND msg_time <= fetched_at
WHERE items.url IS NOT NULL"""


def queue_backlog_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly backlog of URLs requested but not yet fetched."""
    tables = Tables(spark, data_dir)
    return requests.compute_hourly_backlog(
        tables.read("work_topic"), tables.read("posting_pages")
    )


QUEUE_BACKLOG_HOURLY_SQL = f"""
WITH {WORK_ITEMS},
openings AS (SELECT url, min(msg_time) AS instant FROM items WHERE url IS NOT NULL GROUP BY url),
events AS (
    SELECT instant, 1 AS step FROM openings
    UNION ALL
    SELECT min(fetched_at), -1 FROM openings JOIN posting_pages USING (url)
    WHERE html IS NOT NULL AND fetched_at >= instant GROUP BY url)
SELECT to_timestamp(floor(epoch_us(instant) / 3600e6) * 3600) AS hour_start,
    count(*) FILTER (step = 1) AS opened, count(*) FILTER (step = -1) AS closed,
    (sum(sum(step)) OVER (ORDER BY hour_start))::BIGINT AS backlog
FROM events GROUP BY hour_start"""


def stream_work_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the work topic into a deduplicated topic: at most one request per job in 24 hours."""
    workspace = Workspace(spark, data_dir, "thin")
    deduped_topic = workspace.empty_topic("thinned")
    start_request_deduplication(
        workspace.captured_topic("work_topic"), deduped_topic, workspace.options("thin")
    ).wait()
    return parse_work_items(deduped_topic.read())


STREAM_WORK_DEDUP_SQL = f"""
WITH RECURSIVE {WORK_ITEMS},
usable AS (SELECT * FROM items WHERE fingerprint IS NOT NULL AND url IS NOT NULL),
forwarded AS (
    SELECT fingerprint, min(msg_offset) AS msg_offset FROM usable GROUP BY fingerprint
    UNION ALL
    SELECT later.fingerprint, min(later.msg_offset)
    FROM forwarded JOIN usable sent USING (msg_offset)
    JOIN usable later ON later.fingerprint = sent.fingerprint AND later.msg_offset > sent.msg_offset
    WHERE epoch_us(later.msg_time) - epoch_us(sent.msg_time) >= 86400000000
    GROUP BY later.fingerprint)
SELECT * FROM usable SEMI JOIN forwarded USING (msg_offset)"""


def stream_unanswered_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the request and fetch streams, and return the requests not served within an hour."""
    workspace = Workspace(spark, data_dir, "unanswered")
    unanswered = UnansweredRequests(spark, workspace.path("unanswered"))
    topic = workspace.captured_topic("work_topic")
    attempts = workspace.tables.stream("posting_pages")
    unanswered.start(topic, attempts, workspace.options("unanswered")).wait()
    return unanswered.read()


STREAM_UNANSWERED_REQUESTS_SQL = f"""
WITH {WORK_ITEMS}
SELECT msg_offset, msg_time, url FROM items
WHERE url IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM posting_pages p
    WHERE p.url = items.url AND html IS NOT NULL
        AND epoch_us(fetched_at) - epoch_us(msg_time) BETWEEN 0 AND 3600000000)"""
