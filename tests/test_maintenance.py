"""Tests for the storage side effects and idempotency of batch jobs."""

import pytest

from jobloom import schemas
from jobloom.plans import listing_files, listings, maintenance, requests
from jobloom.queries.workspace import Workspace
from jobloom.sources.batches import BatchTable, TextOutput
from jobloom.sources.jobs_table import JobsTable
from tests.support import create_dataframe, job, make_csv_line, collect_sorted_rows


@pytest.fixture
def work(spark, odd_dir) -> Workspace:
    return Workspace(spark, odd_dir, "test")


def read_table_rows(workspace: Workspace, name: str, schema: str) -> list[tuple]:
    return collect_sorted_rows(
        BatchTable(workspace.spark, workspace.path(name), schema).read()
    )


def test_backfill_is_idempotent(work):
    table = work.jobs_table()
    files_df = work.tables.read("listing_files")
    snapshots = []
    for _ in range(2):
        listing_files.backfill(files_df, table, work.path("rejects"))
        rejected_rows = read_table_rows(
            work, "rejects", "file_path string, line string"
        )
        snapshots.append((collect_sorted_rows(table.read()), rejected_rows))
    assert snapshots[0] == snapshots[1]
    assert {path.rpartition(".")[2] for path, _ in snapshots[0][1]} == {"csv"}


def test_every_record_is_either_accepted_or_quarantined(work):
    records_df = work.tables.read("listing_topic")
    listings.quarantine_records(
        records_df, work.path("accepted"), work.path("quarantine")
    )
    accepted = read_table_rows(work, "accepted", "msg_offset bigint")
    rejected = read_table_rows(work, "quarantine", "msg_offset bigint")
    assert accepted and rejected
    assert sorted(accepted + rejected) == collect_sorted_rows(records_df, "msg_offset")


def test_refresh_postings_logs_changes_and_is_idempotent(work):
    table = work.jobs_table()
    attempts_df = work.tables.read("posting_pages")
    rows_before = set(collect_sorted_rows(table.read()))
    changes_df = maintenance.refresh_postings(table, attempts_df, work.path("log"))
    assert maintenance.refresh_postings(table, attempts_df, work.path("log")).isEmpty()

    changed_rows = sorted(
        (row[4], row[6]) for row in set(collect_sorted_rows(table.read())) - rows_before
    )
    assert (
        changed_rows
        == collect_sorted_rows(changes_df, "fingerprint", "new_posting_fingerprint")
        != []
    )
    assert changed_rows == read_table_rows(
        work, "log", "fingerprint string, new_posting_fingerprint string"
    )


def test_exhausted_retries_are_written_to_dead_letter_table(work):
    table = work.jobs_table()
    attempts_df = work.tables.read("posting_pages")
    results_df = maintenance.retry_pending(table, attempts_df, work.path("dead"))
    exhausted_keys = collect_sorted_rows(
        results_df.filter("outcome = 'given_up'"), "fingerprint"
    )
    assert 0 < len(exhausted_keys) < results_df.count()
    assert exhausted_keys == read_table_rows(work, "dead", "fingerprint string")
    assert exhausted_keys == collect_sorted_rows(
        table.read().filter("posting IS NULL"), "fingerprint"
    )


def test_clear_placeholders_nulls_postings_and_requeues_jobs(work):
    table = work.jobs_table()
    topic = work.empty_topic("work")
    rows_before = set(collect_sorted_rows(table.read()))
    cleared_rows = collect_sorted_rows(
        maintenance.clear_placeholders(table, topic), "fingerprint", "url"
    )
    assert maintenance.clear_placeholders(table, topic).isEmpty()

    changed_rows = sorted(
        row[4:] for row in set(collect_sorted_rows(table.read())) - rows_before
    )
    assert changed_rows == [(key, None, None) for key, _ in cleared_rows] != []
    assert (
        collect_sorted_rows(topic.read(), "string(msg_key)", "string(msg_value)")
        == cleared_rows
    )


def test_requests_are_sent_after_clearing_and_resent_after_failure(work, monkeypatch):
    table = work.jobs_table()
    topic = work.empty_topic("work")

    def fail_send(messages_df) -> None:
        requested_df = messages_df.selectExpr("msg_key AS fingerprint")
        assert (
            table.read()
            .join(requested_df, "fingerprint")
            .filter("posting IS NOT NULL")
            .isEmpty()
        )
        raise ConnectionError(collect_sorted_rows(requested_df))

    with monkeypatch.context() as patch, pytest.raises(ConnectionError) as exc_info:
        patch.setattr(topic, "send", fail_send)
        maintenance.clear_placeholders(table, topic)
    maintenance.clear_placeholders(table, topic)
    assert (
        collect_sorted_rows(topic.read(), "string(msg_key)")
        == exc_info.value.args[0]
        != []
    )


def test_expire_jobs_archives_rows_and_is_idempotent(work):
    table = work.jobs_table()
    records_df = work.tables.read("listing_topic")
    archive_path = work.path("old")
    rows_before = collect_sorted_rows(table.read())
    first_run_df, second_run_df = (
        maintenance.expire_jobs(table, records_df, archive_path, 300) for _ in range(2)
    )
    archived_df = maintenance.read_archived_jobs(table, archive_path)
    assert (
        collect_sorted_rows(archived_df, "fingerprint")
        == collect_sorted_rows(first_run_df.filter("archived"), "fingerprint")
        != []
    )
    assert second_run_df.filter("archived").isEmpty()
    assert collect_sorted_rows(table.read().union(archived_df)) == rows_before


def test_rekey_is_idempotent(spark, work):
    key_map_df = maintenance.rekey(
        work.tables.read("jobs"), work.path("once"), work.path("map")
    )
    rekeyed_df = JobsTable(spark, work.path("once")).read()
    maintenance.rekey(rekeyed_df, work.path("twice"), work.path("second_map"))
    assert collect_sorted_rows(
        JobsTable(spark, work.path("twice")).read()
    ) == collect_sorted_rows(rekeyed_df)
    assert collect_sorted_rows(rekeyed_df, "fingerprint") == collect_sorted_rows(
        key_map_df.filter("kept"), "new_fingerprint"
    )
    assert rekeyed_df.count() < len(read_table_rows(work, "map", "kept boolean"))


def test_export_overwrites_previous_output(spark, work):
    output = TextOutput(spark, work.path("lines"))
    for row in (job("Cook"), job('The "best" nurse', "posting")):
        listing_files.export_lines(
            create_dataframe(spark, [row], schemas.JOB_SCHEMA), output
        )
    assert collect_sorted_rows(spark.read.text(output.current_path())) == [
        (make_csv_line(row[:5]),)
    ]


def test_requeue_lost_is_append_only(work):
    topic = work.empty_topic("work")
    jobs_df = work.tables.read("jobs")
    topic.forward(work.tables.read("work_topic"))
    rows_before = collect_sorted_rows(topic.read())
    requeued_count = requests.requeue_lost(jobs_df, topic).count()
    assert requests.requeue_lost(jobs_df, topic).isEmpty()
    assert (
        requeued_count
        and collect_sorted_rows(topic.read())[:-requeued_count] == rows_before
    )


def test_compact_topic_keeps_latest_record_per_key(work):
    records_df = work.tables.read("work_topic")
    target_topic = work.empty_topic("compacted")
    requests.compact_topic(records_df, target_topic)
    latest_by_key = {
        row[2]: row for row in collect_sorted_rows(records_df) if row[2] is not None
    }
    assert collect_sorted_rows(target_topic.read()) == sorted(latest_by_key.values())
