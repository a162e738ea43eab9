"""Batch jobs that modify the jobs table.

Each persists its planned changes before applying them, so a partial failure loses no data and a
rerun completes the work.
"""

from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobloom import schemas
from jobloom.functions.fingerprints import (
    UNIT_SEPARATOR,
    content_fingerprint,
    listing_fingerprint,
)
from jobloom.functions.times import HOUR_US
from jobloom.operators.dedup import first_per_key, last_per_key, top_per_key
from jobloom.operators.joins import anti_join, skew_join
from jobloom.operators.records import (
    deduplicate_listings,
    parse_valid_listings,
    to_work_messages,
)
from jobloom.session import materialize
from jobloom.sources.batches import BatchTable, overwrite_table
from jobloom.sources.jobs_table import JobsTable
from jobloom.sources.pages import get_latest_pages
from jobloom.sources.topics import Topic

CHANGE_SCHEMA = (
    "fingerprint string, change_type string, old_posting_fingerprint string, "
    "new_posting_fingerprint string, posting string"
)


def _join_pages(jobs: DataFrame, pages: DataFrame, how: str = "inner") -> DataFrame:
    return skew_join(jobs, pages, "url", spread_by="fingerprint", how=how)


def refresh_postings(
    table: JobsTable, attempts: DataFrame, change_log_path: str
) -> DataFrame:
    """Update postings that differ from their URL's latest page; log and return the changes."""
    jobs = table.read().select(
        "fingerprint",
        "url",
        "posting_fingerprint",
        content_fingerprint("posting").alias("stored"),
    )
    changes = (
        _join_pages(jobs, get_latest_pages(attempts).select("url", "html"))
        .withColumn("fetched", content_fingerprint("html"))
        .filter("NOT stored <=> fetched")
        .selectExpr(
            "fingerprint",
            "if(stored IS NULL, 'filled', 'replaced') AS change_type",
            "posting_fingerprint AS old_posting_fingerprint",
            "fetched AS new_posting_fingerprint",
            "html AS posting",
        )
    )
    logged_changes = BatchTable(table.spark, change_log_path, CHANGE_SCHEMA).append(
        changes
    )
    table.update_postings(logged_changes, all_known=True)
    return logged_changes.drop("posting")


def replay_attempts(table: JobsTable, attempts: DataFrame, batches: int) -> None:
    """Merge archived pages into the jobs table by URL, in batches ordered by ``fetch_id``."""
    pages = attempts.filter("html IS NOT NULL")
    job_urls = table.read().select("fingerprint", "url")
    for batch in _split_by_id_range(pages, "fetch_id", batches):
        latest_pages = last_per_key(batch, ["url"], ["fetch_id"]).selectExpr(
            "url", "html AS posting"
        )
        table.update_postings(_join_pages(job_urls, latest_pages), all_known=True)


def _split_by_id_range(
    df: DataFrame, id_column: str, num_ranges: int
) -> Iterator[DataFrame]:
    """Split ``df`` into ``num_ranges`` consecutive, equal-width ranges of ``id_column``."""
    min_id, max_id = df.agg(F.min(id_column), F.max(id_column)).first()
    if min_id is None:
        return
    bounds = [
        min_id + (max_id + 1 - min_id) * i // num_ranges for i in range(num_ranges + 1)
    ]
    for start, end in zip(bounds, bounds[1:]):
        yield df.filter(F.col(id_column).between(start, end - 1))


def retry_pending(
    table: JobsTable, attempts: DataFrame, dead_letter_path: str, max_rounds: int = 5
) -> DataFrame:
    """Try each pending job up to ``max_rounds`` times, using its URL's nth attempt in round n.

    A job completes on its URL's first successful fetch, so all rounds are computed in one pass: the
    successful round is the number of preceding failures plus one.
    """
    order_by = ["fetched_at", "fetch_id"]
    first_pages = first_per_key(attempts.filter("html IS NOT NULL"), ["url"], order_by)
    failures = attempts.filter("html IS NULL").select("url", *order_by).distinct()
    first_failures = (
        top_per_key(failures, ["url"], order_by, max_rounds, "failure_no")
        .groupBy("url")
        .agg(F.collect_list(F.struct(*order_by)).alias("failures"))
    )
    failed_rounds = "array_size(filter(failures, failure -> failure < struct(fetched_at, fetch_id)))"
    pages_within_limit = (
        first_pages.join(first_failures, "url", "left")
        .selectExpr(
            "url", "html AS posting", f"coalesce({failed_rounds}, 0) + 1 AS rounds"
        )
        .filter(f"rounds <= {max_rounds}")
    )
    pending = table.read().filter("posting IS NULL").select(*schemas.LISTING_COLUMNS)
    results = materialize(_join_pages(pending, pages_within_limit, "left"))

    overwrite_table(
        results.filter("posting IS NULL").select(*schemas.LISTING_COLUMNS),
        dead_letter_path,
    )
    table.update_postings(results.filter("posting IS NOT NULL"), all_known=True)
    return results.select(
        "fingerprint",
        F.expr(f"coalesce(rounds, {max_rounds}) AS rounds"),
        F.expr("if(posting IS NULL, 'given_up', 'fetched') AS outcome"),
        content_fingerprint("posting").alias("posting_fingerprint"),
    )


def clear_placeholders(
    table: JobsTable, work_topic: Topic, min_companies: int = 5
) -> DataFrame:
    """Clear and requeue postings that are empty or shared by at least ``min_companies`` companies.

    Identical content across employers indicates a block page or a closed-ad notice. Requests are
    sent only after clearing, which could otherwise erase a page that a concurrent fetch job has
    just stored. They are staged in an outbox in the table's folder so that a rerun can send them.
    """
    fetched = table.read().filter("posting IS NOT NULL")
    content_hashes = fetched.select(
        "fingerprint", "url", "company", content_fingerprint("posting").alias("content")
    )
    is_empty = F.col("content") == content_fingerprint(F.lit(""))
    company_counts = content_hashes.groupBy("content").agg(
        F.expr("count(DISTINCT company) AS companies")
    )
    placeholders = company_counts.filter(
        is_empty | (F.col("companies") >= min_companies)
    )
    cleared = skew_join(
        content_hashes, placeholders, "content", spread_by="fingerprint", how="inner"
    )
    cleared = materialize(cleared.select("fingerprint", "url", "companies"))

    outbox = BatchTable(
        table.spark, f"{table.path}/outbox", "fingerprint string, url string"
    )
    outbox.append(cleared.select("fingerprint", "url"))
    table.update_postings(
        cleared.selectExpr("*", "string(NULL) AS posting"), all_known=True
    )
    work_topic.send(to_work_messages(outbox.read().distinct()))
    outbox.clear()
    return cleared


def expire_jobs(
    table: JobsTable, records: DataFrame, archive_path: str, max_age_hours: int = 720
) -> DataFrame:
    """Archive and delete jobs last seen over ``max_age_hours`` before the latest listing record.

    Jobs never seen in the topic are retained. Returns every job's ``last_seen`` and ``archived``.
    """
    latest_time_us = records.selectExpr("unix_micros(max(msg_time))").scalar()
    is_stale = latest_time_us - F.unix_micros("last_seen") > max_age_hours * HOUR_US
    last_seen = (
        parse_valid_listings(records)
        .groupBy("fingerprint")
        .agg(F.expr("max(msg_time) AS last_seen"))
    )
    statuses = table.fingerprints().join(last_seen, "fingerprint", "left")
    statuses = materialize(
        statuses.withColumn("archived", F.coalesce(is_stale, F.lit(False)))
    )

    expired = statuses.filter("archived").select("fingerprint")
    if not expired.isEmpty():
        archive = BatchTable(table.spark, archive_path, schemas.JOB_SCHEMA)
        # A rerun or a job that expires twice can append duplicates; reads take the latest row.
        archive.append(table.read().join(expired, "fingerprint", "left_semi"))
        table.delete(expired)
    return statuses


def read_archived_jobs(table: JobsTable, archive_path: str) -> DataFrame:
    """Return the jobs archived by :func:`expire_jobs` that have not been reinserted."""
    archive = BatchTable(table.spark, archive_path, schemas.JOB_SCHEMA).read_latest(
        ["fingerprint"]
    )
    return anti_join(archive, table.fingerprints(), ["fingerprint"]).select(
        *schemas.JOB_COLUMNS
    )


def rekey(jobs: DataFrame, table_path: str, key_map_path: str) -> DataFrame:
    """Write a new table keyed by fingerprints of delimited fields, and an old-to-new key map.

    Duplicates under the new key are resolved by preferring a posting, then the smallest old key.
    """
    keyed = jobs.withColumns(
        {
            "old_fingerprint": F.col("fingerprint"),
            "new_fingerprint": listing_fingerprint(separator=UNIT_SEPARATOR),
        }
    )
    preferred_keys = keyed.groupBy("new_fingerprint").agg(
        F.expr(
            "min(struct(posting IS NULL, old_fingerprint)).old_fingerprint AS winner"
        )
    )
    key_map = skew_join(
        keyed, preferred_keys, "new_fingerprint", spread_by="old_fingerprint"
    ).selectExpr(
        "old_fingerprint", "new_fingerprint", "old_fingerprint = winner AS kept"
    )
    key_map = overwrite_table(key_map, key_map_path)

    retained_keys = key_map.filter("kept").selectExpr(
        "old_fingerprint AS fingerprint", "new_fingerprint"
    )
    migrated = jobs.join(retained_keys, "fingerprint").withColumn(
        "fingerprint", F.col("new_fingerprint")
    )
    JobsTable.create(jobs.sparkSession, table_path, migrated)
    return key_map


def rebuild_as_of(
    records: DataFrame, attempts: DataFrame, cutoff: datetime, table_path: str
) -> JobsTable:
    """Rebuild the jobs table from the listing records and fetch attempts before ``cutoff``."""
    if cutoff.tzinfo is None:
        raise ValueError("the cut-off needs a time zone")
    listings = materialize(
        deduplicate_listings(records.filter(F.col("msg_time") < cutoff))
    )
    pages = get_latest_pages(attempts.filter(F.col("fetched_at") < cutoff))
    jobs = _join_pages(listings, pages.selectExpr("url", "html AS posting"), "left")
    jobs = jobs.withColumn("posting_fingerprint", content_fingerprint("posting"))
    return JobsTable.create(records.sparkSession, table_path, jobs)
