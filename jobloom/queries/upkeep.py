"""Jobs table maintenance: audits, exports, migrations and repairs."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from jobloom import schemas
from jobloom.operators.records import parse_work_items
from jobloom.plans import jobs, maintenance
from jobloom.plans.listing_files import export_lines
from jobloom.queries.collecting import INGEST_QUEUE_FETCH_CHAIN_SQL
from jobloom.queries.shared_sql import (
    ATTEMPTS,
    LATEST_PAGES,
    LINE_REGEX,
    LISTING_COLUMNS_SQL,
    VALID_RECORDS,
)
from jobloom.queries.workspace import Workspace
from jobloom.sources.batches import BatchTable, TextOutput
from jobloom.sources.tables import Tables
from jobloom.stages import run_stages

REBUILD_CUTOFF = datetime(2024, 4, 1, tzinfo=UTC)

_AD_KEY = "nullif(regexp_extract(url, '[?&]ad=([^&#]+)', 1), '')"


def jobs_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find jobs with empty fields, shifted columns or hashes that do not match their content."""
    return jobs.integrity_problems(Tables(spark, data_dir).read("jobs"))


JOBS_INTEGRITY_AUDIT_SQL = f"""
WITH formed AS (SELECT *, regexp_full_match(fingerprint, '[0-9a-f]{{64}}') AS sound FROM jobs)
SELECT fingerprint, 'empty_field' AS problem FROM jobs WHERE '' IN ({LISTING_COLUMNS_SQL})
UNION ALL SELECT fingerprint, 'bad_fingerprint' FROM formed WHERE NOT sound
UNION ALL SELECT fingerprint, 'wrong_fingerprint' FROM formed
    WHERE sound AND fingerprint <> sha256(job_title || company || job_location || url)
UNION ALL SELECT fingerprint, 'wrong_posting_fingerprint' FROM jobs
    WHERE posting_fingerprint IS DISTINCT FROM sha256(posting)"""


def posting_coverage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up posting coverage by company and location, by company, and overall."""
    return jobs.coverage_rollup(Tables(spark, data_dir).read("jobs"))


POSTING_COVERAGE_ROLLUP_SQL = """
SELECT company, job_location, count(*) AS job_count, count(posting) AS fetched,
    job_count - fetched AS pending, fetched / job_count AS coverage
FROM jobs GROUP BY ROLLUP (company, job_location) HAVING job_count > 0"""


def jobs_collapse_by_ad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate jobs by ad key, as one ad can be stored under several fingerprints."""
    return jobs.collapse_by_ad(Tables(spark, data_dir).read("jobs"))


JOBS_COLLAPSE_BY_AD_SQL = f"""
SELECT fingerprint, ad_key, job_title, company, job_location, url, count(*) OVER ad AS listings
FROM (SELECT *, {_AD_KEY} AS ad_key FROM jobs)
WINDOW ad AS (PARTITION BY coalesce('ad ' || ad_key, 'job ' || fingerprint))
QUALIFY row_number() OVER (ad ORDER BY posting IS NULL, fingerprint) = 1"""


def repost_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster jobs into vacancies by transitively linking title edits and reposts."""
    return jobs.repost_clusters(Tables(spark, data_dir).read("jobs"))


def jobs_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the jobs as listing lines, and flag those that would not round-trip when parsed."""
    workspace = Workspace(spark, data_dir, "export")
    return export_lines(
        workspace.tables.read("jobs"), TextOutput(spark, workspace.path("lines"))
    )


JOBS_EXPORT_LINES_SQL = f"""
SELECT fingerprint, '"' || concat_ws('","', {LISTING_COLUMNS_SQL}) || '"' AS line,
    CASE WHEN NOT regexp_matches(line, {LINE_REGEX}) THEN 'lost'
        WHEN regexp_extract(line, {LINE_REGEX}, {LISTING_COLUMNS_SQL.split(", ")}) = struct_pack({LISTING_COLUMNS_SQL})
            THEN 'same'
        ELSE 'changed' END AS round_trip
FROM jobs"""


def jobs_rekey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rekey the jobs with fingerprints of delimited fields, and return the old-to-new mapping."""
    workspace = Workspace(spark, data_dir, "rekey")
    return maintenance.rekey(
        workspace.tables.read("jobs"), workspace.path("jobs"), workspace.path("key_map")
    )


JOBS_REKEY_SQL = """
SELECT fingerprint AS old_fingerprint,
    sha256(concat_ws(chr(31), job_title, company, job_location, url)) AS new_fingerprint,
    row_number() OVER (PARTITION BY new_fingerprint ORDER BY posting IS NULL, fingerprint) = 1
        AS kept
FROM jobs"""


def posting_refresh_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the jobs whose page has changed in the archive, and return the changes."""
    workspace = Workspace(spark, data_dir, "refresh")
    attempts = workspace.tables.read("posting_pages")
    return maintenance.refresh_postings(
        workspace.jobs_table(), attempts, workspace.path("changes")
    )


POSTING_REFRESH_MERGE_SQL = f"""
WITH {LATEST_PAGES}
SELECT fingerprint, if(posting IS NULL, 'filled', 'replaced') AS change_type,
    posting_fingerprint AS old_posting_fingerprint, sha256(html) AS new_posting_fingerprint
FROM jobs JOIN latest_pages USING (url) WHERE posting IS DISTINCT FROM html"""


def fetch_retry_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try each pending job up to five times, and dead-letter those that still have no posting."""
    workspace = Workspace(spark, data_dir, "retry")
    attempts = workspace.tables.read("posting_pages")
    return maintenance.retry_pending(
        workspace.jobs_table(), attempts, workspace.path("dead_letters")
    )


FETCH_RETRY_ROUNDS_SQL = f"""
WITH {ATTEMPTS},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at, fetch_id) AS n
    FROM attempts),
successes AS (SELECT DISTINCT ON (url) * FROM numbered WHERE n <= 5 AND html IS NOT NULL ORDER BY n)
SELECT fingerprint, coalesce(n, 5)::INT AS rounds, if(n IS NULL, 'given_up', 'fetched') AS outcome,
    sha256(html) AS posting_fingerprint
FROM jobs LEFT JOIN successes USING (url) WHERE posting IS NULL"""


def clear_placeholder_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clear block pages and closed-ad pages stored as postings, and requeue their jobs."""
    workspace = Workspace(spark, data_dir, "placeholders")
    return maintenance.clear_placeholders(
        workspace.jobs_table(), workspace.empty_topic("work_topic")
    )


CLEAR_PLACEHOLDER_POSTINGS_SQL = """
SELECT fingerprint, url, count(DISTINCT company) OVER (PARTITION BY posting) AS companies
FROM jobs WHERE posting IS NOT NULL QUALIFY posting = '' OR companies >= 5"""


def expire_stale_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the jobs not listed for 30 days, and return every job with an ``archived`` flag."""
    workspace = Workspace(spark, data_dir, "expire")
    records = workspace.tables.read("listing_topic")
    return maintenance.expire_jobs(
        workspace.jobs_table(), records, workspace.path("archive")
    )


EXPIRE_STALE_JOBS_SQL = f"""
WITH {VALID_RECORDS},
seen AS (SELECT fingerprint, max(msg_time) AS last_seen FROM valid GROUP BY fingerprint)
SELECT fingerprint, last_seen,
    coalesce(last_seen + INTERVAL 720 HOURS < (SELECT max(msg_time) FROM listing_topic), false)
        AS archived
FROM jobs LEFT JOIN seen USING (fingerprint)"""


def jobs_rebuild_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the jobs table as of :data:`REBUILD_CUTOFF` from the topic and page archive."""
    workspace = Workspace(spark, data_dir, "rebuild")
    records = workspace.tables.read("listing_topic")
    attempts = workspace.tables.read("posting_pages")
    return maintenance.rebuild_as_of(
        records, attempts, REBUILD_CUTOFF, workspace.path("jobs")
    ).read()


JOBS_REBUILD_AS_OF_SQL = f"""
WITH {VALID_RECORDS},
listed AS (
    SELECT DISTINCT ON (fingerprint) * FROM valid
    WHERE msg_time < TIMESTAMPTZ '{REBUILD_CUTOFF}' ORDER BY msg_offset),
fetched AS (
    SELECT DISTINCT ON (url) url, html FROM posting_pages
    WHERE html IS NOT NULL AND fetched_at < TIMESTAMPTZ '{REBUILD_CUTOFF}'
    ORDER BY fetched_at DESC, fetch_id DESC)
SELECT {LISTING_COLUMNS_SQL}, html AS posting, sha256(html) AS posting_fingerprint
FROM listed LEFT JOIN fetched USING (url)"""


def jobs_table_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the page archive into the jobs table in four batches, then compact and return it."""
    workspace = Workspace(spark, data_dir, "compact")
    table = workspace.jobs_table()
    maintenance.replay_attempts(
        table, workspace.tables.read("posting_pages"), batches=4
    )
    table.compact()
    return table.read()


JOBS_TABLE_COMPACTION_SQL = f"""
WITH newest AS (SELECT url, arg_max(html, fetch_id) AS html FROM posting_pages GROUP BY url)
SELECT {LISTING_COLUMNS_SQL}, coalesce(html, posting) AS posting,
    coalesce(sha256(html), posting_fingerprint) AS posting_fingerprint
FROM jobs LEFT JOIN newest USING (url)"""


def jobs_upkeep_in_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the jobs table with the collector, then run expire, refresh, clean and report in place.

    Returns all active and archived jobs, with flags for the stages that modified each one.
    """
    workspace = Workspace(spark, data_dir, "upkeep")
    table = workspace.jobs_table()
    topic = workspace.empty_topic("work_topic")
    config = workspace.config(captured_listings=True)
    run_stages(spark, config, ["ingest", "queue", "fetch"])
    maintenance_start_offset = topic.end_position()
    run_stages(spark, config, ["expire", "refresh", "clean", "report"])

    archived = maintenance.read_archived_jobs(table, workspace.path("archive"))
    refreshed = BatchTable(
        spark, workspace.path("change_log"), maintenance.CHANGE_SCHEMA
    ).read()
    cleared = parse_work_items(topic.read()).filter(
        f"msg_offset >= {maintenance_start_offset}"
    )
    flag_columns = ["archived", "refreshed", "cleared"]
    return (
        table.read()
        .unionByName(
            archived.selectExpr("*", "true AS archived"), allowMissingColumns=True
        )
        .join(
            refreshed.selectExpr("fingerprint", "true AS refreshed"),
            "fingerprint",
            "left",
        )
        .join(
            cleared.selectExpr("fingerprint", "true AS cleared"), "fingerprint", "left"
        )
        .fillna(False, flag_columns)
        .select(*schemas.JOB_COLUMNS, *flag_columns)
    )


JOBS_UPKEEP_IN_PLACE_SQL = f"""
WITH built AS MATERIALIZED ({INGEST_QUEUE_FETCH_CHAIN_SQL}), {VALID_RECORDS}, {LATEST_PAGES},
stale AS (
    SELECT fingerprint FROM valid GROUP BY fingerprint
    HAVING max(msg_time) + INTERVAL 720 HOURS < (SELECT max(msg_time) FROM listing_topic)),
renewed AS (
    SELECT {LISTING_COLUMNS_SQL}, html IS NOT NULL AND html IS DISTINCT FROM posting AS refreshed,
        coalesce(html, posting) AS page, if(refreshed, sha256(html), posting_fingerprint) AS hashed
    FROM built ANTI JOIN stale USING (fingerprint) LEFT JOIN latest_pages USING (url)),
judged AS (
    SELECT *, page IS NOT NULL
        AND (page = '' OR count(DISTINCT company) OVER (PARTITION BY page) >= 5) AS cleared
    FROM renewed)
SELECT {LISTING_COLUMNS_SQL}, if(cleared, NULL, page) AS posting,
    if(cleared, NULL, hashed) AS posting_fingerprint, false AS archived, refreshed, cleared
FROM judged
UNION ALL SELECT *, true, false, false FROM built SEMI JOIN stale USING (fingerprint)"""
