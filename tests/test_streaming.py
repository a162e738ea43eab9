"""Streaming results are independent of batch boundaries and of when a failure occurs."""

import math
from collections.abc import Callable, Iterator
from dataclasses import replace
from pathlib import Path
from threading import Barrier, Event

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobloom import schemas
from jobloom.operators.records import parse_work_items
from jobloom.queries import archive, collecting, listings, requests
from jobloom.queries.shared_sql import VALID_RECORDS
from jobloom.queries.workspace import Workspace
from jobloom.session import get_shared_folder
from jobloom.sources.batches import BatchTable
from jobloom.sources.jobs_table import JobsTable, TableNotFoundError
from jobloom.sources.pages import make_archive_page_source
from jobloom.sources.text_files import write_text_files
from jobloom.sources.topics import FileTopic, PartitionedTopic
from jobloom.streaming.alerts import PostingChanges, SearchAlerts
from jobloom.streaming.fetch import start_fetch
from jobloom.streaming.ingest import REJECT_SCHEMA, start_ingest
from jobloom.streaming.monitors import HourlyIntake, TopicBursts, drain_in_batches
from jobloom.streaming.publish import (
    publish_new_files,
    parse_published_cards,
    start_page_publisher,
)
from jobloom.streaming.queue import start_queue
from jobloom.streaming.requests import UnansweredRequests, start_request_deduplication
from jobloom.streaming.runner import RunningJob, RunOptions, wait_for_all
from tests.support import (
    assert_equals_sql,
    make_fetch_attempt,
    executed_plans,
    create_dataframe,
    job,
    make_csv_line,
    make_listing,
    make_kafka_record,
    collect_sorted_rows,
)

REJECTS_SQL = f"""
WITH {VALID_RECORDS}
SELECT msg_offset, msg_time, decode(msg_value) AS raw_value, 0 AS msg_partition
FROM listing_topic ANTI JOIN valid USING (msg_offset)"""


@pytest.fixture
def work(spark, odd_dir) -> Workspace:
    return Workspace(spark, odd_dir, "test")


@pytest.fixture(autouse=True)
def small_batches_against_large_tables(monkeypatch) -> None:
    """Force every batch to prefilter the stored rows before joining, as it would in production."""
    monkeypatch.setattr("jobloom.operators.joins.estimated_bytes", lambda df: 10**12)
    monkeypatch.setattr("jobloom.operators.joins._NARROWING_RATIO", 0)


def crash(*_) -> None:
    raise RuntimeError("planned failure")


def crash_and_restart(
    start_job: Callable[[RunOptions], RunningJob], options: RunOptions
) -> None:
    """Fail between writing and committing the first batch, then restart and run to completion."""
    with pytest.raises(StreamingQueryException, match="planned failure"):
        start_job(replace(options, after_batch=crash)).wait()
    start_job(options).wait()


def split_into_batches(
    df: DataFrame, column: str, num_batches: int = 3
) -> Iterator[DataFrame]:
    """Split ``df`` into ``num_batches`` batches covering ascending ranges of ``column``."""
    ids = [value for (value,) in collect_sorted_rows(df.select(column).distinct())]
    for i in range(num_batches):
        batch_ids = ids[i * len(ids) // num_batches : (i + 1) * len(ids) // num_batches]
        yield df.filter(F.col(column).between(batch_ids[0], batch_ids[-1]))


def populate_topic_incrementally(work: Workspace, name: str) -> Iterator[FileTopic]:
    """Publish the captured records in batches, yielding the same topic after each batch."""
    topic = work.empty_topic(name)
    for batch_df in split_into_batches(work.tables.read(name), "msg_offset"):
        topic.forward(batch_df)
        yield topic


def populate_table_incrementally(
    work: Workspace, name: str, column: str
) -> Iterator[DataFrame]:
    table = BatchTable(work.spark, work.path(name), schemas.TABLES[name])
    for batch_df in split_into_batches(work.tables.read(name), column):
        table.append(batch_df)
        yield table.read_stream()


def read_message_keys(topic: FileTopic) -> list[str]:
    return [key for (key,) in collect_sorted_rows(topic.read(), "string(msg_key)")]


def test_ingest_in_small_batches_is_idempotent_after_crash_and_replay(
    spark, work, odd_dir
):
    table = work.jobs_table()
    rejects = BatchTable(spark, work.path("rejects"), REJECT_SCHEMA)
    topic = work.captured_topic("listing_topic")
    limit = work.share_of("listing_topic", 3)

    def start_job(options: RunOptions) -> RunningJob:
        return start_ingest(topic, table, rejects.path, options)

    crash_and_restart(start_job, work.options("ingest", max_records=limit))
    assert_equals_sql(table.read(), collecting.INGEST_LISTINGS_SQL, odd_dir)
    start_job(work.options("ingest", reset=True)).wait()
    assert_equals_sql(table.read(), collecting.INGEST_LISTINGS_SQL, odd_dir)
    assert_equals_sql(rejects.read(), REJECTS_SQL, odd_dir)


def test_ingest_consumes_recreated_topic(spark, work):
    table = JobsTable.create(spark, work.path("jobs"))
    topic = work.empty_topic("listings")
    for title in ("Cook", "Nurse"):
        topic.recreate()
        topic.forward(
            create_dataframe(
                spark,
                [make_kafka_record(0, make_csv_line(make_listing(title)))],
                "listing_topic",
            )
        )
        start_ingest(topic, table, work.path("rejects"), work.options("ingest")).wait()
    assert collect_sorted_rows(table.read()) == [job("Cook"), job("Nurse")]


@pytest.mark.parametrize("limit", [1, None])
def test_ingest_distinguishes_equal_offsets_across_partitions(spark, work, limit):
    table = JobsTable.create(spark, work.path("jobs"))
    rejects = BatchTable(spark, work.path("rejects"), REJECT_SCHEMA)
    topic = PartitionedTopic(spark, work.path("listings"), 2)
    # Synthetic corrupt values. Key "a" maps to partition 0 and key "e" to partition 1.
    altered_line = make_csv_line(["Chef", *make_listing("Cook")[1:]])
    messages = [
        ("e", "cut"),
        ("e", altered_line),
        ("a", "torn"),
        ("a", make_csv_line(make_listing("Cook"))),
    ]
    records = [
        make_kafka_record(offset, value, key)
        for offset, (key, value) in enumerate(messages)
    ]
    topic.forward(create_dataframe(spark, records, "listing_topic"))
    start_ingest(
        topic, table, rejects.path, work.options("ingest", max_records=limit)
    ).wait()
    rejected_rows = collect_sorted_rows(
        rejects.read(), "msg_partition", "msg_offset", "raw_value"
    )
    assert rejected_rows == [(0, 0, "torn"), (1, 0, "cut")]
    assert collect_sorted_rows(table.read()) == [job("Cook")]


def test_ingest_parses_a_batch_once(spark, work):
    topic = work.captured_topic("listing_topic")
    table = work.jobs_table()
    with executed_plans(spark) as plans:
        start_ingest(topic, table, work.path("rejects"), work.options("ingest")).wait()
    assert sum("RLIKE" in plan.upper() for plan in plans) == 1


def test_fetch_in_small_batches_is_idempotent_after_crash_and_replay(work, odd_dir):
    table = work.jobs_table()
    pages = make_archive_page_source(work.tables.read("posting_pages"))
    topic = work.captured_topic("work_topic")
    limit = work.share_of("work_topic", 3)

    def start_job(options: RunOptions) -> RunningJob:
        return start_fetch(topic, table, pages, options)

    crash_and_restart(start_job, work.options("fetch", reset=True, max_records=limit))
    assert_equals_sql(table.read(), collecting.FETCH_POSTINGS_SQL, odd_dir)
    start_job(work.options("replay", reset=True)).wait()
    assert_equals_sql(table.read(), collecting.FETCH_POSTINGS_SQL, odd_dir)


def test_fetch_defaults_to_latest_offset_and_checkpoint_overrides_reset(spark, work):
    cook, nurse = job("Cook"), job("Nurse")
    table = JobsTable.create(
        spark, work.path("jobs"), create_dataframe(spark, [cook, nurse], "jobs")
    )
    pages = make_archive_page_source(
        create_dataframe(spark, [make_fetch_attempt(1, "url", "page")], "posting_pages")
    )
    topic = work.empty_topic("work")
    topic.forward(
        create_dataframe(spark, [make_kafka_record(0, "url", cook[4])], "work_topic")
    )
    start_fetch(topic, table, pages, work.options("fetch")).wait()
    topic.forward(
        create_dataframe(spark, [make_kafka_record(1, "url", nurse[4])], "work_topic")
    )
    start_fetch(topic, table, pages, work.options("fetch", reset=True)).wait()
    assert collect_sorted_rows(table.read()) == [cook, job("Nurse", "page")]


def test_queue_publishes_each_job_once_across_table_changes(spark, work):
    baker = job("Baker")
    clerk = job("Clerk")
    cook = job("Cook", "")
    nurse = job("Nurse")
    table = JobsTable.create(
        spark, work.path("jobs"), create_dataframe(spark, [cook, nurse], "jobs")
    )
    topic = work.empty_topic("work")
    options = work.options("queue")
    crash_and_restart(lambda options: start_queue(table, topic, options), options)
    assert read_message_keys(topic) == [nurse[4]]

    table.insert_new(create_dataframe(spark, [baker, clerk], "jobs"))
    table.update_postings(
        create_dataframe(spark, [job("Baker", "served before it was queued")], "jobs")
    )
    table.compact()
    start_queue(table, topic, options).wait()
    assert read_message_keys(topic) == sorted([nurse[4], clerk[4]])

    table.update_postings(create_dataframe(spark, [job("Nurse", "page")], "jobs"))
    start_queue(table, topic, replace(options, reset=True)).wait()
    assert read_message_keys(topic) == [clerk[4]]


def test_fetch_cleans_up_per_batch_temporary_tables(spark, work):
    def list_temp_tables() -> set[Path]:
        return set(Path(get_shared_folder(spark), "jobloom").glob("temporary-*"))

    before = list_temp_tables()
    pages = make_archive_page_source(work.tables.read("posting_pages"))
    options = work.options("fetch", reset=True, max_records=100)
    start_fetch(
        work.captured_topic("work_topic"), work.jobs_table(), pages, options
    ).wait()
    (reduced_archive,) = list_temp_tables() - before
    assert any(reduced_archive.glob("bucket=*"))


def test_concurrent_ingest_and_fetch_preserve_all_inserts_and_updates(work, odd_dir):
    table = work.jobs_table()
    pages = make_archive_page_source(work.tables.read("posting_pages"))
    listing_topic = work.captured_topic("listing_topic")
    work_topic = work.captured_topic("work_topic")
    # Each topic yields three batches. The barrier synchronizes the two jobs after every batch.
    barrier = Barrier(2, timeout=300)
    settings = {
        "reset": True,
        "max_records": 100,
        "after_batch": lambda *_: barrier.wait(),
    }
    wait_for_all(
        start_ingest(
            listing_topic,
            table,
            work.path("rejects"),
            work.options("ingest", **settings),
        ),
        start_fetch(work_topic, table, pages, work.options("fetch", **settings)),
    )
    listings_sql = f"SELECT fingerprint, url FROM ({collecting.INGEST_LISTINGS_SQL})"
    assert_equals_sql(table.read().select("fingerprint", "url"), listings_sql, odd_dir)
    existing_jobs = table.read().join(
        work.tables.read("jobs"), "fingerprint", "left_semi"
    )
    assert_equals_sql(
        existing_jobs.select(*schemas.JOB_COLUMNS),
        collecting.FETCH_POSTINGS_SQL,
        odd_dir,
    )


def test_lagging_queue_job_checks_rewritten_rows_against_current_table(spark, work):
    table = JobsTable.create(
        spark, work.path("jobs"), create_dataframe(spark, [job("Cook")], "jobs")
    )
    topic = work.empty_topic("work")
    table_changed = Event()

    def change_table_once(*_) -> None:
        if not table_changed.is_set():
            table.insert_new(
                create_dataframe(spark, map(job, ["Baker", "Clerk", "Nurse"]), "jobs")
            )
            table.update_postings(
                create_dataframe(spark, [job("Baker", "page")], "jobs")
            )
            table.delete(
                create_dataframe(spark, [job("Clerk")], "jobs").select("fingerprint")
            )
            table_changed.set()

    options = work.options(
        "queue", idle_seconds=math.inf, after_batch=change_table_once
    )
    queue_job = start_queue(table, topic, options)
    queue_job.catch_up()
    queue_job.query.stop()
    assert read_message_keys(topic) == sorted([job("Cook")[4], job("Nurse")[4]])


def test_long_running_queue_job_raises_if_table_is_replaced(spark, work, monkeypatch):
    table, other_table = (
        JobsTable.create(spark, work.path(name)) for name in ("jobs", "other")
    )
    queue_job = start_queue(
        table, work.empty_topic("work"), work.options("q", idle_seconds=60)
    )
    monkeypatch.setattr(table, "version_names", other_table.version_names)
    with pytest.raises(TableNotFoundError, match="no longer be followed"):
        queue_job.wait()
    assert not spark.streams.active


def test_new_files_are_published_once(work, odd_dir):
    folder = work.path("files")
    topic = work.empty_topic("listings")
    for batch_df in split_into_batches(
        work.tables.read("listing_files"), "file_path", 2
    ):
        write_text_files(batch_df, folder)
        with pytest.raises(StreamingQueryException):
            publish_new_files(folder, topic, work.options("publish", after_batch=crash))
        publish_new_files(folder, topic, work.options("publish"))
    lines = topic.read().selectExpr("msg_key", "string(msg_value) AS line")
    assert_equals_sql(lines, collecting.PUBLISH_LISTING_FILES_SQL, odd_dir)


def test_page_publisher(work, odd_dir):
    topic = work.empty_topic("listings")
    options = work.options("publish")
    for pages in populate_table_incrementally(work, "result_pages", "page_id"):
        crash_and_restart(
            lambda options: start_page_publisher(pages, topic, options), options
        )
    assert_equals_sql(
        parse_published_cards(topic.read()),
        collecting.STREAM_PAGES_TO_TOPIC_SQL,
        odd_dir,
    )


@pytest.mark.parametrize(
    ("kind", "sql"),
    [
        pytest.param(HourlyIntake, listings.STREAM_HOURLY_INTAKE_SQL, id="intake"),
        pytest.param(TopicBursts, listings.STREAM_TOPIC_BURSTS_SQL, id="bursts"),
    ],
)
def test_monitors_include_late_records_without_double_counting(
    spark, work, odd_dir, kind, sql
):
    monitor = kind(spark, work.path("monitor"))
    for topic in populate_topic_incrementally(work, "listing_topic"):
        crash_and_restart(
            lambda options: monitor.start(topic, options), work.options("monitor")
        )
    assert_equals_sql(monitor.read(), sql, odd_dir)
    monitor.start(topic, work.options("monitor", reset=True)).wait()
    assert_equals_sql(monitor.read(), sql, odd_dir)


def test_search_alerts(spark, work, odd_dir):
    alerts = SearchAlerts(spark, work.path("alerts"))
    options = work.options("alerts")
    jobs = work.tables.read("jobs")
    searches = work.tables.read("searches")
    for topic in populate_topic_incrementally(work, "listing_topic"):
        crash_and_restart(
            lambda options: alerts.start(topic, jobs, searches, options), options
        )
    assert_equals_sql(alerts.read(), listings.STREAM_SEARCH_ALERTS_SQL, odd_dir)


def test_posting_changes(spark, work, odd_dir):
    changes = PostingChanges(spark, work.path("alerts"))
    for attempts in populate_table_incrementally(work, "posting_pages", "fetch_id"):
        crash_and_restart(
            lambda options: changes.start(attempts, options), work.options("changes")
        )
    assert_equals_sql(changes.read(), archive.STREAM_POSTING_CHANGES_SQL, odd_dir)


def test_thinning(work, odd_dir):
    deduplicated_topic = work.empty_topic("thinned")
    options = work.options("thin")
    for topic in populate_topic_incrementally(work, "work_topic"):
        crash_and_restart(
            lambda options: start_request_deduplication(
                topic, deduplicated_topic, options
            ),
            options,
        )
    assert_equals_sql(
        parse_work_items(deduplicated_topic.read()),
        requests.STREAM_WORK_DEDUP_SQL,
        odd_dir,
    )


def test_state_can_be_compacted_between_crash_and_restart(work, odd_dir, monkeypatch):
    monkeypatch.setattr("jobloom.sources.batches._MAX_BATCHES", 1)
    test_thinning(work, odd_dir)


def test_unanswered_requests(spark, work, odd_dir):
    unanswered = UnansweredRequests(spark, work.path("unanswered"))
    options = work.options("join")
    topics = populate_topic_incrementally(work, "work_topic")
    streams = populate_table_incrementally(work, "posting_pages", "fetch_id")
    for topic, attempts in zip(topics, streams):
        crash_and_restart(
            lambda options: unanswered.start(topic, attempts, options), options
        )
    assert_equals_sql(
        unanswered.read(), requests.STREAM_UNANSWERED_REQUESTS_SQL, odd_dir
    )


def test_max_records_of_one_yields_single_record_batches(spark, work):
    offsets = [3, 4, 9, 20, 21, 22, 50, 51, 60, 70, 80, 81]
    topic = work.empty_topic("topic")
    topic.forward(
        create_dataframe(
            spark, [make_kafka_record(offset, None) for offset in offsets], "work_topic"
        )
    )
    options = work.options("drain", max_records=1)
    assert collect_sorted_rows(drain_in_batches(topic, options)) == [
        (batch_id, offset, offset, 1) for batch_id, offset in enumerate(offsets)
    ]
    assert collect_sorted_rows(drain_in_batches(topic, options)) == []


def test_restart_replays_only_failed_offset_range_even_if_limit_changes(work):
    topic = work.captured_topic("work_topic")
    batch_sizes = []

    def crash_on_second_batch(batch_df: DataFrame) -> None:
        batch_sizes.append(batch_df.count())
        if len(batch_sizes) == 2:
            crash()

    with pytest.raises(StreamingQueryException, match="planned failure"):
        drain_in_batches(
            topic, work.options("drain", max_records=100), crash_on_second_batch
        )
    drain_in_batches(
        topic, work.options("drain", max_records=70), crash_on_second_batch
    )
    assert batch_sizes == [100, 100, 100, 70, 30]


@pytest.mark.parametrize("idle_seconds", [None, 3])
def test_first_batch_failure_is_propagated(work, idle_seconds):
    options = work.options("drain", idle_seconds=idle_seconds)
    with pytest.raises(StreamingQueryException, match="planned failure"):
        drain_in_batches(work.captured_topic("work_topic"), options, handle=crash)


def test_long_running_job_consumes_new_records_and_stops_when_idle(spark, work):
    topic = work.empty_topic("topic")
    pending_records = [
        make_kafka_record(2, "c"),
        make_kafka_record(1, "b"),
        make_kafka_record(0, "a"),
    ]

    def publish_next_record(*_) -> None:
        if pending_records:
            topic.forward(
                create_dataframe(spark, [pending_records.pop()], "work_topic")
            )

    publish_next_record()
    batches = drain_in_batches(
        topic, work.options("follow", idle_seconds=2), handle=publish_next_record
    )
    assert collect_sorted_rows(batches, "first_offset") == [(0,), (1,), (2,)]
    assert not spark.streams.active


def test_long_running_job_stops_on_empty_topic(work):
    options = work.options("follow", idle_seconds=0.5)
    assert (
        collect_sorted_rows(drain_in_batches(work.empty_topic("topic"), options)) == []
    )


def test_one_failing_job_stops_the_others(spark, work):
    records = work.captured_topic("work_topic").read_stream()
    running = Event()
    healthy_job = RunningJob(
        records, lambda *_: running.set(), work.options("a", idle_seconds=600)
    )
    assert running.wait(60)
    with pytest.raises(StreamingQueryException, match="planned failure"):
        wait_for_all(healthy_job, RunningJob(records, crash, work.options("b")))
    assert not spark.streams.active
