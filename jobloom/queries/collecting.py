"""Collection pipeline jobs (publish, ingest, queue and fetch), run individually or together."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobloom.operators.records import deduplicate_listings
from jobloom.plans.listing_files import backfill, publish_files
from jobloom.plans.maintenance import expire_jobs, refresh_postings
from jobloom.queries.shared_sql import (
    CARDS,
    FILE_LINES,
    INGESTED_JOBS,
    LATEST_PAGES,
    LISTING_COLUMNS_SQL,
    SCRAPED_FILES,
    VALID_RECORDS,
    WORK_ITEMS,
    build_line_columns_sql,
    build_lines_cte,
)
from jobloom.queries.workspace import Workspace
from jobloom.sources.jobs_table import JobsTable
from jobloom.sources.pages import make_archive_page_source
from jobloom.sources.text_files import write_text_files
from jobloom.stages import run_stages
from jobloom.streaming.fetch import start_fetch
from jobloom.streaming.ingest import start_ingest
from jobloom.streaming.publish import (
    publish_new_files,
    parse_published_cards,
    start_page_publisher,
)
from jobloom.streaming.queue import start_queue
from jobloom.streaming.recovery import simulate_crash_recovery
from jobloom.streaming.runner import wait_for_all

_KEY_TEXT = "CAST(msg_key AS string) AS msg_key"
_VALUE_TEXT = "CAST(msg_value AS string) AS msg_value"


def publish_listing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the listing files and publish them twice to show that publishing is idempotent."""
    workspace = Workspace(spark, data_dir, "publish")
    listing_dir = workspace.path("listing_files")
    topic = workspace.empty_topic("listing_topic")
    write_text_files(workspace.tables.read("listing_files"), listing_dir)
    publish_files(listing_dir, topic)
    publish_files(listing_dir, topic)
    return topic.read().selectExpr(_KEY_TEXT, "CAST(msg_value AS string) AS line")


PUBLISH_LISTING_FILES_SQL = (
    f"WITH {FILE_LINES} SELECT NULL::VARCHAR AS msg_key, line FROM lines"
)


def stream_new_listing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the files incrementally in two batches, older first, and count records per line."""
    workspace = Workspace(spark, data_dir, "watch-files")
    listing_dir = workspace.path("listing_files")
    topic = workspace.empty_topic("listing_topic")
    files = workspace.tables.read("listing_files")
    midpoint = files.selectExpr(
        "min(modified_at) + (max(modified_at) - min(modified_at)) / 2"
    )
    is_older = F.col("modified_at") <= midpoint.scalar()
    for batch in (files.filter(is_older), files.filter(~is_older)):
        write_text_files(batch, listing_dir)
        publish_new_files(listing_dir, topic, workspace.options("publish"))
    lines = topic.read().selectExpr("CAST(msg_value AS string) AS line")
    return lines.groupBy("line").agg(F.expr("count(*) AS records"))


STREAM_NEW_LISTING_FILES_SQL = f"""
WITH {FILE_LINES} SELECT line, count(*) AS records FROM lines GROUP BY line"""


def stream_pages_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream result pages into the listing topic, deduplicating listings within each crawl."""
    workspace = Workspace(spark, data_dir, "publish-pages")
    topic = workspace.empty_topic("listing_topic")
    start_page_publisher(
        workspace.tables.stream("result_pages"), topic, workspace.options("publish")
    ).wait()
    return parse_published_cards(topic.read())


STREAM_PAGES_TO_TOPIC_SQL = f"""
WITH {CARDS}
SELECT DISTINCT ON (crawl_id, fingerprint) crawl_id, fingerprint, page_id,
    '"' || concat_ws('","', {LISTING_COLUMNS_SQL}) || '"' AS line
FROM cards JOIN stored_pages USING (page_id) ORDER BY page_id, item_no"""


def ingest_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the listing topic into the jobs table and return the table."""
    workspace = Workspace(spark, data_dir, "ingest")
    topic = workspace.captured_topic("listing_topic")
    table = workspace.jobs_table()
    start_ingest(
        topic, table, workspace.path("rejects"), workspace.options("ingest")
    ).wait()
    return table.read()


INGEST_LISTINGS_SQL = f"WITH {INGESTED_JOBS} SELECT * FROM ingested"


def ingest_listings_first_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the jobs table, run the initial load from the listing topic and return the table."""
    workspace = Workspace(spark, data_dir, "first-ingest")
    topic = workspace.captured_topic("listing_topic")
    table = JobsTable.open_or_create(spark, workspace.path("jobs"))
    start_ingest(
        topic, table, workspace.path("rejects"), workspace.options("ingest")
    ).wait()
    return table.read()


INGEST_LISTINGS_FIRST_RUN_SQL = f"""
WITH {VALID_RECORDS}
SELECT {LISTING_COLUMNS_SQL}, NULL::VARCHAR AS posting, NULL::VARCHAR AS posting_fingerprint
FROM first_records"""


def ingest_listings_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate an ingest job crash, resume and reset, and return metrics for each run."""
    workspace = Workspace(spark, data_dir, "recovery")
    topic = workspace.captured_topic("listing_topic")
    table = workspace.jobs_table()
    return simulate_crash_recovery(
        topic, table, workspace.path("rejects"), workspace.options("ingest")
    )


INGEST_LISTINGS_REPLAY_SQL = f"""
WITH {INGESTED_JOBS}
SELECT run_name, if(run_name = 'resume', 0, (SELECT count(*) FROM listing_topic)) AS records_read,
    if(run_name = 'first', (SELECT count(*) FROM new_listings), 0) AS rows_inserted,
    (SELECT count(*) FROM ingested) AS table_rows,
    (SELECT count(*) FROM ingested WHERE posting IS NULL) AS pending_rows
FROM (VALUES ('first'), ('resume'), ('reset')) runs(run_name)"""


def backfill_jobs_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the jobs table directly from the archived listing files and return the table."""
    workspace = Workspace(spark, data_dir, "backfill")
    table = workspace.jobs_table()
    backfill(workspace.tables.read("listing_files"), table, workspace.path("rejects"))
    return table.read()


BACKFILL_JOBS_FROM_FILES_SQL = f"""
WITH {FILE_LINES},
oldest AS (
    SELECT DISTINCT ON (fingerprint) * FROM (SELECT *, {build_line_columns_sql("line")} FROM lines)
    WHERE fingerprint <> '' ORDER BY modified_at, file_path, line_no)
SELECT {LISTING_COLUMNS_SQL}, posting, posting_fingerprint FROM jobs
UNION ALL SELECT {LISTING_COLUMNS_SQL}, NULL, NULL FROM oldest ANTI JOIN jobs USING (fingerprint)"""


def queue_pending_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream jobs without a posting into the work topic and return its records."""
    workspace = Workspace(spark, data_dir, "queue")
    topic = workspace.empty_topic("work_topic")
    start_queue(workspace.jobs_table(), topic, workspace.options("queue")).wait()
    return topic.read().selectExpr(_KEY_TEXT, _VALUE_TEXT)


QUEUE_PENDING_POSTINGS_SQL = """
SELECT fingerprint AS msg_key, url AS msg_value FROM jobs WHERE posting IS NULL"""


def queue_table_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the queue job before and after updates and inserts, and tag records by run number."""
    workspace = Workspace(spark, data_dir, "queue-changes")
    table = workspace.jobs_table()
    topic = workspace.empty_topic("work_topic")
    start_queue(table, topic, workspace.options("queue")).wait()
    second_run_offset = topic.end_position()

    refresh_postings(
        table, workspace.tables.read("posting_pages"), workspace.path("changes")
    )
    table.insert_new(deduplicate_listings(workspace.tables.read("listing_topic")))
    start_queue(table, topic, workspace.options("queue")).wait()
    run_no_sql = f"if(msg_offset < {second_run_offset}, 1, 2) AS run_no"
    return topic.read().selectExpr(_KEY_TEXT, _VALUE_TEXT, run_no_sql)


QUEUE_TABLE_CHANGES_SQL = f"""
WITH {INGESTED_JOBS}
SELECT fingerprint AS msg_key, url AS msg_value, 1 AS run_no FROM jobs WHERE posting IS NULL
UNION ALL SELECT fingerprint, url, 2 FROM new_listings"""


def queue_follows_rewrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep one queue job running through compaction, deletes and inserts on its source table.

    Phase 1 leaves the table unchanged. Phase 2 compacts it and ingests the first half of the
    listing topic. Phase 3 expires jobs last seen more than a week before the end of that half, and
    ingests the second half. Returns the work topic's records, tagged with the phase that
    produced them.
    """
    workspace = Workspace(spark, data_dir, "queue-rewrites")
    table = workspace.jobs_table()
    topic = workspace.empty_topic("work_topic")
    first_half, second_half = workspace.halves_of("listing_topic")
    queue_job = start_queue(
        table, topic, workspace.options("queue", idle_seconds=math.inf)
    )
    try:
        queue_job.catch_up()
        second_phase_offset = topic.end_position()
        table.compact()
        table.insert_new(deduplicate_listings(first_half))
        queue_job.catch_up()
        third_phase_offset = topic.end_position()
        expire_jobs(table, first_half, workspace.path("archive"), max_age_hours=168)
        table.insert_new(deduplicate_listings(second_half))
        queue_job.catch_up()
    finally:
        queue_job.query.stop()
    phase_no_sql = f"1 + int(msg_offset >= {second_phase_offset}) + int(msg_offset >= {third_phase_offset})"
    return topic.read().selectExpr(
        f"{phase_no_sql} AS phase_no", _KEY_TEXT, _VALUE_TEXT
    )


QUEUE_FOLLOWS_REWRITES_SQL = f"""
WITH {VALID_RECORDS},
earlier AS (
    SELECT msg_offset, msg_time FROM listing_topic
    QUALIFY 2 * row_number() OVER (ORDER BY msg_offset) <= count(*) OVER ()),
second AS (
    SELECT fingerprint, url FROM first_records
    SEMI JOIN earlier USING (msg_offset) ANTI JOIN jobs USING (fingerprint)),
stale AS (
    SELECT fingerprint FROM valid SEMI JOIN earlier USING (msg_offset) GROUP BY fingerprint
    HAVING max(msg_time) + INTERVAL 168 HOURS < (SELECT max(msg_time) FROM earlier)),
remaining AS (
    (SELECT fingerprint FROM jobs UNION SELECT fingerprint FROM second) EXCEPT FROM stale),
third AS (
    SELECT DISTINCT ON (fingerprint) fingerprint, url FROM valid
    ANTI JOIN earlier USING (msg_offset) ANTI JOIN remaining USING (fingerprint)
    ORDER BY msg_offset)
SELECT 1 AS phase_no, fingerprint AS msg_key, url AS msg_value FROM jobs WHERE posting IS NULL
UNION ALL SELECT 2, * FROM second UNION ALL SELECT 3, * FROM third"""


def fetch_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch queued postings from the page archive and return the jobs table.

    Each micro-batch reads at most half of the work topic.
    """
    workspace = Workspace(spark, data_dir, "fetch")
    table = workspace.jobs_table()
    page_source = make_archive_page_source(workspace.tables.read("posting_pages"))
    topic = workspace.captured_topic("work_topic")
    batch_size = workspace.share_of("work_topic", 2)
    start_fetch(
        topic,
        table,
        page_source,
        workspace.options("fetch", reset=True, max_records=batch_size),
    ).wait()
    return table.read()


FETCH_POSTINGS_SQL = f"""
WITH {WORK_ITEMS}, {LATEST_PAGES},
fetched AS (
    SELECT fingerprint, arg_max(html, msg_offset) AS html
    FROM items JOIN latest_pages USING (url) GROUP BY fingerprint)
SELECT {LISTING_COLUMNS_SQL}, coalesce(html, posting) AS posting,
    coalesce(sha256(html), posting_fingerprint) AS posting_fingerprint
FROM jobs LEFT JOIN fetched USING (fingerprint)"""


def concurrent_ingest_and_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest and fetch jobs concurrently on one jobs table and return the table."""
    workspace = Workspace(spark, data_dir, "ingest-and-fetch")
    table = workspace.jobs_table()
    page_source = make_archive_page_source(workspace.tables.read("posting_pages"))
    listing_topic = workspace.captured_topic("listing_topic")
    work_topic = workspace.captured_topic("work_topic")
    wait_for_all(
        start_ingest(
            listing_topic, table, workspace.path("rejects"), workspace.options("ingest")
        ),
        start_fetch(
            work_topic, table, page_source, workspace.options("fetch", reset=True)
        ),
    )
    return table.read()


def ingest_queue_fetch_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest, queue and fetch stages sequentially and return the jobs table."""
    workspace = Workspace(spark, data_dir, "chain")
    table = workspace.jobs_table()
    run_stages(
        spark, workspace.config(captured_listings=True), ["ingest", "queue", "fetch"]
    )
    return table.read()


INGEST_QUEUE_FETCH_CHAIN_SQL = f"""
WITH {INGESTED_JOBS}, {LATEST_PAGES}
SELECT ingested.* REPLACE (
    coalesce(html, posting) AS posting,
    coalesce(sha256(html), posting_fingerprint) AS posting_fingerprint)
FROM ingested
LEFT JOIN latest_pages ON latest_pages.url = if(posting IS NULL, ingested.url, NULL)"""


def pages_to_enriched_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all five stages, from stored result pages to a new jobs table with postings."""
    workspace = Workspace(spark, data_dir, "collect")
    run_stages(spark, workspace.config())
    return JobsTable(spark, workspace.path("jobs")).read()


PAGES_TO_ENRICHED_JOBS_SQL = f"""
WITH {SCRAPED_FILES}, {build_lines_cte("scraped_files")}, {LATEST_PAGES},
first_lines AS (
    SELECT DISTINCT ON (fingerprint) * FROM (SELECT *, {build_line_columns_sql("line")} FROM lines)
    WHERE fingerprint <> '' ORDER BY crawl_id, page_start, line_no)
SELECT {LISTING_COLUMNS_SQL}, html AS posting, sha256(html) AS posting_fingerprint
FROM first_lines LEFT JOIN latest_pages USING (url)"""
