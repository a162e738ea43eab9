"""Queries over the listing topic: parsing, validation, reconciliation, monitoring and sketches."""

from pyspark.sql import DataFrame, SparkSession

from jobloom.plans import listings, sketches
from jobloom.queries.shared_sql import (
    CARDS,
    FILE_LINES,
    INGESTED_JOBS,
    LISTING_COLUMNS_SQL,
    VALID_RECORDS,
    build_line_columns_sql,
)
from jobloom.queries.workspace import Workspace
from jobloom.sources.batches import overwrite_table
from jobloom.sources.tables import Tables
from jobloom.streaming.alerts import SearchAlerts
from jobloom.streaming.monitors import HourlyIntake, TopicBursts


def listing_lines_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record into the five listing fields."""
    return listings.parse_records(Tables(spark, data_dir).read("listing_topic"))


LISTING_LINES_PARSE_SQL = (
    f"WITH {VALID_RECORDS} SELECT msg_offset, {LISTING_COLUMNS_SQL} FROM parsed"
)


def listing_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split records into accepted and quarantined outputs, and return the quarantined records."""
    workspace = Workspace(spark, data_dir, "validate")
    records = workspace.tables.read("listing_topic")
    return listings.quarantine_records(
        records, workspace.path("accepted"), workspace.path("quarantine")
    )


LISTING_LINE_REJECTS_SQL = f"""
WITH {VALID_RECORDS}
SELECT msg_offset,
    CASE WHEN msg_value IS NULL THEN 'null_value' WHEN fingerprint = '' THEN 'no_match'
        WHEN NOT regexp_full_match(fingerprint, '[0-9a-f]{{64}}') THEN 'bad_fingerprint'
        WHEN fingerprint <> sha256(job_title || company || job_location || url)
            THEN 'wrong_fingerprint' END AS reason,
    decode(msg_value) AS raw_value
FROM parsed WHERE reason IS NOT NULL"""


def listing_line_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover listings from rejected records, verifying each repair against its fingerprint."""
    return listings.repair_records(Tables(spark, data_dir).read("listing_topic"))


LISTING_LINE_REPAIR_SQL = rf"""
WITH quarantine AS ({LISTING_LINE_REJECTS_SQL}),
split_values AS (
    SELECT msg_offset, unnest([1, 2, 3, 4]) AS wide,
        string_split(regexp_extract(raw_value, '(?s)^"(.*)"[\r\n]*$', 1), '","') AS pieces
    FROM quarantine),
readings AS (
    SELECT *, pieces[:wide - 1] || [array_to_string(pieces[wide:wide + len(pieces) - 5], '","')]
        || pieces[wide + len(pieces) - 4:] AS fields
    FROM split_values WHERE len(pieces) >= 5)
SELECT DISTINCT ON (msg_offset) msg_offset, fields[1] AS job_title, fields[2] AS company,
    fields[3] AS job_location, fields[4] AS url, lower(fields[5]) AS fingerprint
FROM readings WHERE fingerprint = sha256(job_title || company || job_location || url)
ORDER BY wide"""


def listing_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per listing with its occurrence count and first and last seen times."""
    return listings.summarize_sightings(Tables(spark, data_dir).read("listing_topic"))


LISTING_SIGHTINGS_SQL = f"""
WITH {VALID_RECORDS},
seen AS (
    SELECT min(msg_offset) AS first_offset, count(*) AS sightings, min(msg_time) AS first_seen,
        max(msg_time) AS last_seen,
        count(DISTINCT make_timestamp(epoch_us(msg_time))::DATE) AS days_seen
    FROM valid GROUP BY fingerprint)
SELECT fingerprint, job_title, company, job_location, url, seen.*
FROM seen JOIN valid ON msg_offset = first_offset"""


def fingerprint_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find different listings that share a fingerprint; ingestion keeps only one of them."""
    return listings.find_fingerprint_conflicts(
        Tables(spark, data_dir).read("listing_topic")
    )


FINGERPRINT_CONFLICTS_SQL = f"""
WITH {VALID_RECORDS}
SELECT min(msg_offset) AS first_offset, fingerprint, job_title, company, job_location, url,
    count(*) AS records,
    fingerprint = sha256(job_title || company || job_location || url) AS hash_matches
FROM valid GROUP BY {LISTING_COLUMNS_SQL} QUALIFY count(*) OVER (PARTITION BY fingerprint) > 1"""


def ingest_daily_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily records by ingest outcome: rejected, already known, inserted or repeated."""
    tables = Tables(spark, data_dir)
    return listings.count_daily_ingest_outcomes(
        tables.read("listing_topic"), tables.read("jobs")
    )


INGEST_DAILY_OUTCOMES_SQL = f"""
WITH {VALID_RECORDS},
outcomes AS (
    SELECT make_timestamp(epoch_us(msg_time))::DATE AS msg_date,
        CASE WHEN coalesce(fingerprint, '') = '' THEN 'rejected'
            WHEN fingerprint IN (SELECT fingerprint FROM jobs) THEN 'known'
            WHEN msg_offset IN (SELECT msg_offset FROM first_records) THEN 'inserted'
            ELSE 'repeated' END AS outcome
    FROM parsed)
SELECT msg_date, count(*) AS records, count(*) FILTER (outcome = 'rejected') AS rejected,
    count(*) FILTER (outcome = 'known') AS known,
    count(*) FILTER (outcome = 'inserted') AS inserted,
    count(*) FILTER (outcome = 'repeated') AS repeated
FROM outcomes GROUP BY msg_date"""


def company_weekly_new_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new listings per company and week, with the week-over-week change."""
    return listings.count_weekly_new_listings(
        Tables(spark, data_dir).read("listing_topic")
    )


COMPANY_WEEKLY_NEW_LISTINGS_SQL = f"""
WITH {VALID_RECORDS},
weekly AS (
    SELECT company, date_trunc('week', make_timestamp(epoch_us(msg_time)))::DATE AS week_start,
        count(*) AS new_listings
    FROM (SELECT DISTINCT ON (fingerprint) * FROM valid ORDER BY msg_time, msg_offset) GROUP BY ALL)
SELECT this.*, this.new_listings - coalesce(past.new_listings, 0) AS week_change
FROM weekly this
LEFT JOIN weekly past ON past.company = this.company AND past.week_start = this.week_start - 7"""


def listing_lifetime_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the listing survival curve, used to tune crawl frequency and job expiry."""
    return listings.estimate_survival_curve(
        Tables(spark, data_dir).read("listing_topic")
    )


LISTING_LIFETIME_CURVE_SQL = f"""
WITH {VALID_RECORDS},
spans AS (
    SELECT ((epoch_us(max(msg_time)) - epoch_us(min(msg_time))) // 86400000000)::INT AS days_listed,
        max(msg_time) + INTERVAL 168 HOURS < (SELECT max(msg_time) FROM listing_topic) AS has_ended
    FROM valid GROUP BY fingerprint),
days AS (
    SELECT days_listed, (SELECT count(*) FROM spans WHERE days_listed >= s.days_listed) AS reached,
        count(*) FILTER (has_ended) AS ended
    FROM spans s GROUP BY days_listed)
SELECT *, product(1 - ended / reached) OVER (ORDER BY days_listed) AS still_listed FROM days"""


def listing_stage_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fingerprint, whether pages, files, topic and table have it."""
    table_names = ("result_pages", "listing_files", "listing_topic", "jobs")
    return listings.reconcile_stages(*map(Tables(spark, data_dir).read, table_names))


LISTING_STAGE_RECONCILE_SQL = f"""
WITH {CARDS}, {FILE_LINES}, {VALID_RECORDS},
filed AS (SELECT * FROM (SELECT {build_line_columns_sql("line")} FROM lines) WHERE fingerprint <> '')
SELECT fingerprint, fingerprint IN (SELECT fingerprint FROM cards) AS on_page,
    fingerprint IN (SELECT fingerprint FROM filed) AS in_file,
    fingerprint IN (SELECT fingerprint FROM valid) AS in_topic,
    fingerprint IN (SELECT fingerprint FROM jobs) AS in_table
FROM (
    SELECT fingerprint FROM cards UNION SELECT fingerprint FROM filed
    UNION SELECT fingerprint FROM valid UNION SELECT fingerprint FROM jobs)"""


def stream_hourly_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a table of hourly record, malformed line and byte counts."""
    workspace = Workspace(spark, data_dir, "intake")
    monitor = HourlyIntake(spark, workspace.path("hours"))
    monitor.start(
        workspace.captured_topic("listing_topic"), workspace.options("intake")
    ).wait()
    return monitor.read()


STREAM_HOURLY_INTAKE_SQL = f"""
WITH {VALID_RECORDS}
SELECT to_timestamp(floor(epoch_us(msg_time) / 3600e6) * 3600) AS hour_start, count(*) AS records,
    count(*) FILTER (coalesce(fingerprint, '') = '') AS invalid_records,
    coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes
FROM parsed GROUP BY ALL"""


def stream_topic_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic and sessionize it into bursts using a three-second inactivity gap."""
    workspace = Workspace(spark, data_dir, "bursts")
    monitor = TopicBursts(spark, workspace.path("spans"))
    monitor.start(
        workspace.captured_topic("listing_topic"), workspace.options("bursts")
    ).wait()
    return monitor.read()


STREAM_TOPIC_BURSTS_SQL = """
WITH gaps AS (
    SELECT msg_time, epoch_us(msg_time) - lag(epoch_us(msg_time)) OVER (ORDER BY msg_time) AS gap
    FROM listing_topic),
numbered AS (
    SELECT msg_time, count(*) FILTER (gap >= 3000000) OVER (ORDER BY msg_time) AS burst FROM gaps)
SELECT min(msg_time) AS first_time, max(msg_time) AS last_time, count(*) AS records
FROM numbered GROUP BY burst"""


def stream_search_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic and emit one alert per match between a saved search and a new listing."""
    workspace = Workspace(spark, data_dir, "search-alerts")
    topic = workspace.captured_topic("listing_topic")
    alerts = SearchAlerts(spark, workspace.path("alerts"))
    jobs = workspace.tables.read("jobs")
    searches = workspace.tables.read("searches")
    alerts.start(topic, jobs, searches, workspace.options("alerts")).wait()
    return alerts.read()


STREAM_SEARCH_ALERTS_SQL = f"""
WITH {INGESTED_JOBS}
SELECT search_id, fingerprint, msg_offset, job_title
FROM new_listings JOIN searches ON contains(lower(job_title), lower(term))
WHERE place IS NULL OR contains(lower(job_location), lower(place))"""


def approx_distinct_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily HyperLogLog sketches and estimate distinct listings per day and trailing week."""
    workspace = Workspace(spark, data_dir, "distinct-listings")
    daily_sketches = overwrite_table(
        sketches.build_daily_sketches(workspace.tables.read("listing_topic")),
        workspace.path("sketches"),
    )
    return sketches.estimate_trailing_distinct_listings(daily_sketches)


def approx_frequent_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the topic's heavy hitters (sponsored listings) without counting every listing."""
    return sketches.find_frequent_listings(
        Tables(spark, data_dir).read("listing_topic")
    )


def approx_known_listing_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a Bloom filter of known fingerprints and check the topic's listings against it."""
    workspace = Workspace(spark, data_dir, "known-listings")
    records = workspace.tables.read("listing_topic")
    jobs = workspace.tables.read("jobs")
    return sketches.apply_bloom_filter(records, jobs, workspace.path("filter"))
