"""Pipeline stages of the collector, configured from settings::

    searches -crawl-> result pages -scrape-> listing files -publish-> listing topic
    listing topic -ingest-> jobs table -queue-> work topic -fetch-> jobs table

Stages communicate only through storage, so each can be run, stopped and rerun independently. The
maintenance stages (expire, refresh, clean and report) operate directly on the collector's table.
"""

import logging
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace
from typing import Any
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from jobloom.operators.offsets import Positions, filter_from_positions
from jobloom.plans import crawler, jobs, maintenance, market
from jobloom.plans.consumers import CommitLog, format_messages, consume
from jobloom.plans.listing_files import publish_files
from jobloom.plans.names import resolve_companies, title_groups
from jobloom.plans.scrape import listing_files, write_listing_files
from jobloom.session import materialize, scratch
from jobloom.settings import Config, Settings
from jobloom.sources.batches import TextOutput, overwrite_table
from jobloom.sources.jobs_table import JobsTable
from jobloom.sources.kafka import KafkaTopic
from jobloom.sources.pages import make_archive_page_source, make_live_page_source
from jobloom.sources.tables import read_table
from jobloom.sources.topics import (
    CapturedTopic,
    FileTopic,
    PartitionedTopic,
    Topic,
    TopicSource,
)
from jobloom.streaming.fetch import start_fetch
from jobloom.streaming.ingest import start_ingest
from jobloom.streaming.publish import publish_new_files
from jobloom.streaming.queue import start_queue
from jobloom.streaming.runner import RunOptions

log = logging.getLogger(__name__)

# Reports available to the report stage. Each requires only the jobs DataFrame.
REPORTS = {
    "posting_coverage_rollup": jobs.coverage_rollup,
    "jobs_integrity_audit": jobs.integrity_problems,
    "jobs_collapse_by_ad": jobs.collapse_by_ad,
    "repost_clusters": jobs.repost_clusters,
    "posting_details_extract": market.posting_details,
    "pay_by_location": market.pay_by_location,
    "skill_pairs": market.skill_pairs,
    "top_companies_per_location": market.top_companies,
    "company_name_resolution": resolve_companies,
    "job_title_groups": title_groups,
}

_POLL_SECONDS = 1.0


def open_topic(spark: SparkSession, settings: Settings, name: str) -> Topic:
    if settings.kafka:
        return KafkaTopic(spark, name, settings.kafka)
    path = f"{settings.locate(settings.topics)}/{name}"
    if settings.partitions == 1:
        return FileTopic(spark, path, settings.segment_records)
    return PartitionedTopic(spark, path, settings.partitions, settings.segment_records)


def open_source(spark: SparkSession, settings: Settings, name: str) -> TopicSource:
    if settings.topic_dump:
        return CapturedTopic(spark, settings.locate(settings.topic_dump))
    return open_topic(spark, settings, name)


def open_jobs(spark: SparkSession, settings: Settings) -> JobsTable:
    return JobsTable(spark, settings.locate(settings.jobs_table))


def crawl(spark: SparkSession, settings: Settings) -> None:
    """Crawl each search until no new results appear: live, or from a stored site into files."""
    if not settings.fetcher and not settings.site_pages:
        raise ValueError("crawling needs the setting fetcher or site_pages")
    searches = read_table(spark, "searches", settings.locate(settings.searches))
    crawls_path = settings.locate(settings.crawls)
    if settings.site_pages:
        crawler.crawl_stored_site(
            searches,
            read_table(spark, "crawls", crawls_path),
            read_table(spark, "site_pages", settings.locate(settings.site_pages)),
            settings.locate(settings.listing_files),
            settings.origin,
            settings.pause_seconds or crawler.NO_PAUSE,
        )
    else:
        crawler.crawl_searches(
            searches,
            settings.fetcher,
            crawls_path,
            settings.locate(settings.result_pages),
            settings.origin,
            settings.pause_seconds or crawler.LIVE_PAUSE_SECONDS,
        )


def scrape(spark: SparkSession, settings: Settings) -> None:
    """Parse stored result pages into one listing file per page."""
    pages = read_table(spark, "result_pages", settings.locate(settings.result_pages))
    files = materialize(listing_files(pages, settings.origin))
    write_listing_files(files, settings.locate(settings.listing_files))


def publish(spark: SparkSession, settings: Settings) -> None:
    """Truncate the listing topic and publish all listing file lines, or append only new files."""
    topic = open_topic(spark, settings, settings.listing_topic)
    folder = settings.locate(settings.listing_files)
    if settings.new_files_only:
        publish_new_files(folder, topic, _build_run_options(settings, "publish"))
    else:
        publish_files(folder, topic)


def ingest(spark: SparkSession, settings: Settings) -> None:
    """Insert new listings from the topic into the jobs table, which is created if missing."""
    topic = open_source(spark, settings, settings.listing_topic)
    table = JobsTable.open_or_create(spark, settings.locate(settings.jobs_table))
    rejects_path = settings.locate(settings.rejects)
    start_ingest(
        topic, table, rejects_path, _build_run_options(settings, "ingest")
    ).wait()


def queue(spark: SparkSession, settings: Settings) -> None:
    """Publish jobs that have no posting to the work topic."""
    topic = open_topic(spark, settings, settings.work_topic)
    start_queue(
        open_jobs(spark, settings), topic, _build_run_options(settings, "queue")
    ).wait()


def fetch(spark: SparkSession, settings: Settings) -> None:
    """Fetch the postings requested on the work topic and store them in the jobs table."""
    table = open_jobs(spark, settings)
    topic = open_source(spark, settings, settings.work_topic)
    if settings.fetcher:
        page_source = make_live_page_source(
            settings.fetcher, settings.locate(settings.fetch_log)
        )
    else:
        archive_path = settings.locate(settings.posting_pages)
        page_source = make_archive_page_source(
            read_table(spark, "posting_pages", archive_path)
        )
    start_fetch(topic, table, page_source, _build_run_options(settings, "fetch")).wait()


def expire(spark: SparkSession, settings: Settings) -> None:
    """Archive jobs that have not appeared on the listing topic for ``max_age_hours``."""
    table = open_jobs(spark, settings)
    archive_path = settings.locate(settings.archive)
    records = open_source(spark, settings, settings.listing_topic).read()
    maintenance.expire_jobs(table, records, archive_path, settings.max_age_hours)


def refresh(spark: SparkSession, settings: Settings) -> None:
    """Update each job with the latest archived page for its URL, and log the changes."""
    table = open_jobs(spark, settings)
    change_log_path = settings.locate(settings.change_log)
    attempts = read_table(
        spark, "posting_pages", settings.locate(settings.posting_pages)
    )
    maintenance.refresh_postings(table, attempts, change_log_path)


def clean(spark: SparkSession, settings: Settings) -> None:
    """Clear block pages and closed-ad pages stored as postings, and requeue their jobs."""
    table = open_jobs(spark, settings)
    maintenance.clear_placeholders(
        table, open_topic(spark, settings, settings.work_topic)
    )


def report(spark: SparkSession, settings: Settings) -> None:
    """Run the ``reports`` on the jobs table, writing each as the latest batch of its subfolder."""
    report_names = settings.reports.replace(",", " ").split()
    if unknown := sorted(set(report_names) - set(REPORTS)):
        raise ValueError(f"unknown reports {unknown}; choose from {list(REPORTS)}")
    jobs_df = open_jobs(spark, settings).read()
    for name in report_names:
        overwrite_table(
            REPORTS[name](jobs_df), f"{settings.locate(settings.report_folder)}/{name}"
        )


STAGES = {
    stage.__name__: stage
    for stage in (
        crawl,
        scrape,
        publish,
        ingest,
        queue,
        fetch,
        expire,
        refresh,
        clean,
        report,
    )
}
FROM_STORED_PAGES = ("scrape", "publish", "ingest", "queue", "fetch")


def run_stages(
    spark: SparkSession,
    config: Config,
    names: Sequence[str] = FROM_STORED_PAGES,
    **overrides: Any,
) -> None:
    """Run the named stages sequentially. A failed stage raises, and the rest do not run."""
    unknown = sorted({*names, *config.stages} - set(STAGES))
    if unknown:
        raise ValueError(f"unknown stages {unknown}; choose from {list(STAGES)}")
    for name in names:
        settings = config.for_stage(name, **overrides)
        if name == "fetch" and "queue" in names:
            # Otherwise the first fetch run would skip the requests that were just queued.
            settings = replace(settings, reset=True)
        log.info("running the %s stage", name)
        with scratch():
            STAGES[name](spark, settings)


def tail(
    spark: SparkSession,
    settings: Settings,
    group: str,
    topic: str,
    show: Callable[[DataFrame], None] | None = None,
) -> Iterator[Positions]:
    """Write a consumer group's unread records as text, ``show`` them, and yield the new offsets.

    Each batch of ``max_records`` is written and committed separately. With ``idle_seconds`` set,
    polling continues for as long as new records keep arriving.
    """
    source = open_source(spark, settings, topic)
    commit_log = CommitLog(spark, settings.locate(settings.group_commits))
    folder = f"{settings.locate(settings.messages)}/topic={topic}/group={quote(group, safe='')}"
    limit = settings.max_records
    reset = settings.reset

    def write_batch(records: DataFrame) -> None:
        messages = format_messages(records, topic)
        TextOutput(spark, folder).replace(messages.select("message"))
        if show:
            show(messages)

    while True:
        positions = consume(
            source.read(), topic, commit_log, group, write_batch, limit, reset
        )
        yield positions
        if not _wait_for_new_records(source, positions, settings.idle_seconds or 0):
            return
        reset = False


def _wait_for_new_records(
    source: TopicSource, positions: Positions, timeout: float
) -> bool:
    deadline = time.monotonic() + timeout
    while time.monotonic() < deadline:
        time.sleep(min(timeout, _POLL_SECONDS))
        if not filter_from_positions(source.read(), positions).isEmpty():
            return True
    return False


def _build_run_options(settings: Settings, stage: str) -> RunOptions:
    checkpoint = f"{settings.locate(settings.checkpoints)}/{stage}"
    return RunOptions(
        checkpoint, settings.reset, settings.max_records, settings.idle_seconds
    )
