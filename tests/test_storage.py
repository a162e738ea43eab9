"""Test the storage layer: batch tables, the jobs table, topics and text files."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter

from jobloom import schemas
from jobloom.plans.listing_files import publish_files
from jobloom.plans.scrape import listing_files, write_listing_files
from jobloom.session import materialize, scratch, get_shared_folder
from jobloom.sources.batches import BatchTable, TextOutput
from jobloom.sources.jobs_table import (
    ConcurrentWriteError,
    JobsTable,
    NotATableError,
    TableNotFoundError,
    normalize_job_columns,
)
from jobloom.sources.text_files import write_text_files
from jobloom.sources.topics import FileTopic, PartitionedTopic
from jobloom.streaming.monitors import drain_in_batches
from jobloom.streaming.publish import publish_new_files
from jobloom.streaming.runner import RunOptions
from tests.support import (
    START,
    card,
    create_dataframe,
    job,
    make_csv_line,
    make_listing,
    make_result_page,
    collect_sorted_rows,
    sha256,
)

KEY_VALUE_SCHEMA = "key string, value int"
POSTING_SCHEMA = "fingerprint string, posting string"
MESSAGE_SCHEMA = "msg_key string, msg_value string"


def list_files_recursively(folder: Path) -> set[Path]:
    return {path for path in folder.rglob("*") if path.is_file()}


def test_materialize_writes_to_shared_folder(spark):
    materialized_df = materialize(spark.range(5))
    assert get_shared_folder(spark) == spark.conf.get("spark.checkpoint.dir")
    assert all(
        get_shared_folder(spark) in path for path in materialized_df.inputFiles()
    )
    assert materialized_df.count() == 5


def test_scratch_cleans_up_only_its_own_temporary_tables(spark):
    def exists(df) -> bool:
        return Path(df.inputFiles()[0].removeprefix("file:")).exists()

    outer_df = materialize(spark.range(1))
    with scratch():
        temp_df = materialize(outer_df)
        retained_df = materialize(outer_df, lasting=True)
        assert exists(temp_df)
    assert [exists(df) for df in (outer_df, temp_df, retained_df)] == [
        True,
        False,
        True,
    ]


class TestBatchTable:
    @pytest.fixture
    def table(self, spark, tmp_path) -> BatchTable:
        return BatchTable(spark, str(tmp_path / "table"), KEY_VALUE_SCHEMA)

    def test_append_is_idempotent_per_batch_name(self, spark, table):
        assert collect_sorted_rows(table.read()) == []
        table.append(create_dataframe(spark, [("a", 1)], KEY_VALUE_SCHEMA), "first")
        assert collect_sorted_rows(
            table.append(create_dataframe(spark, [("b", 2)], KEY_VALUE_SCHEMA), "first")
        ) == [("a", 1)]
        assert collect_sorted_rows(table.read()) == [("a", 1)]

    def test_read_latest_returns_last_appended_row_per_key(self, spark, table):
        table.append(
            create_dataframe(spark, [("a", 1), ("b", 1)], KEY_VALUE_SCHEMA), "z"
        )
        table.append(create_dataframe(spark, [("a", 0)], KEY_VALUE_SCHEMA), "y")
        assert collect_sorted_rows(table.read_latest(["key"])) == [("a", 0), ("b", 1)]

    def test_replace_preserves_snapshot_for_existing_readers(self, spark, table):
        table.append(create_dataframe(spark, [("a", 1)], KEY_VALUE_SCHEMA))
        snapshot_df = table.read()
        table.replace(snapshot_df.selectExpr("key", "value + 1 AS value"))
        assert (
            collect_sorted_rows(snapshot_df),
            collect_sorted_rows(table.read()),
        ) == ([("a", 1)], [("a", 2)])
        table.clear()
        assert collect_sorted_rows(table.read()) == []

    def test_failed_append_commits_no_rows(self, spark, table, tmp_path):
        failing_sql = "int(if(id = 3, raise_error('no'), id)) AS value"
        failing_df = spark.range(4).selectExpr("'a' AS key", failing_sql)
        with pytest.raises(PySparkException):
            table.append(failing_df, "first")
        assert collect_sorted_rows(table.read()) == []
        assert collect_sorted_rows(
            table.append(create_dataframe(spark, [("a", 1)], KEY_VALUE_SCHEMA), "first")
        ) == [("a", 1)]


def test_text_output_is_replaced(spark, tmp_path):
    output = TextOutput(spark, str(tmp_path))
    assert output.current_path() is None
    for text in ("old", '"new"'):
        output.replace(create_dataframe(spark, [(text,)], "line string"))
    assert collect_sorted_rows(spark.read.text(output.current_path())) == [('"new"',)]


class TestJobsTable:
    COOK, NURSE = job("Cook", "<p>cook</p>"), job("Nurse")

    @pytest.fixture
    def table(self, spark, tmp_path) -> JobsTable:
        jobs = create_dataframe(spark, [self.COOK, self.NURSE], "jobs")
        return JobsTable.create(spark, str(tmp_path / "jobs"), jobs)

    def test_missing_table_is_created_empty(self, spark, tmp_path):
        path = str(tmp_path / "new")
        with pytest.raises(TableNotFoundError):
            JobsTable(spark, path)
        jobs = JobsTable.open_or_create(spark, path).read()
        assert jobs.dtypes == [(name, "string") for name in schemas.JOB_COLUMNS]
        assert jobs.isEmpty()

    def test_existing_table_is_opened_and_never_recreated(self, spark, table):
        assert JobsTable.open_or_create(spark, table.path).read().count() == 2
        with pytest.raises(FileExistsError):
            JobsTable.create(spark, table.path)

    def test_non_table_directory_is_rejected_and_left_unchanged(self, spark, tmp_path):
        (tmp_path / "notes.txt").write_text("mine")
        with pytest.raises(NotATableError):
            JobsTable.open_or_create(spark, str(tmp_path))
        assert list(tmp_path.iterdir()) == [tmp_path / "notes.txt"]

    def test_insert_does_not_modify_existing_rows(self, spark, table, at_either_size):
        modified_listing = ("Chef", *self.COOK[1:5])
        for _ in range(2):
            table.insert_new(
                create_dataframe(
                    spark,
                    [modified_listing, make_listing("Clerk")],
                    schemas.LISTING_SCHEMA,
                )
            )
        assert collect_sorted_rows(table.read()) == [
            job("Clerk"),
            self.COOK,
            self.NURSE,
        ]

    def test_null_listing_field_fails_entire_merge(self, spark, table):
        listings = [make_listing("Clerk"), ("Baker", None, "Remote", "url", "key")]
        with pytest.raises(PySparkException, match="company of a job must not be null"):
            table.insert_new(create_dataframe(spark, listings, schemas.LISTING_SCHEMA))
        assert collect_sorted_rows(table.read()) == [self.COOK, self.NURSE]

    def test_updates_overwrite_and_clear_but_never_insert(
        self, spark, table, at_either_size
    ):
        table.update_postings(
            create_dataframe(
                spark, [(self.NURSE[4], "first"), ("unknown", "x")], POSTING_SCHEMA
            )
        )
        table.update_postings(
            create_dataframe(
                spark, [(self.NURSE[4], ""), (self.COOK[4], None)], POSTING_SCHEMA
            )
        )
        assert collect_sorted_rows(table.read()) == [job("Cook"), job("Nurse", "")]

    def test_update_does_not_apply_to_job_inserted_later(self, spark, table):
        table.update_postings(
            create_dataframe(
                spark, [(make_listing("Clerk")[4], "early")], POSTING_SCHEMA
            )
        )
        table.insert_new(
            create_dataframe(spark, [make_listing("Clerk")], schemas.LISTING_SCHEMA)
        )
        assert job("Clerk") in collect_sorted_rows(table.read())

    def test_compaction_preserves_rows_and_drops_superseded_postings(
        self, spark, table
    ):
        table.insert_new(
            create_dataframe(spark, [make_listing("Clerk")], schemas.LISTING_SCHEMA)
        )
        for posting in ("first", "second"):
            table.update_postings(
                create_dataframe(spark, [(self.NURSE[4], posting)], POSTING_SCHEMA)
            )
        rows_before = collect_sorted_rows(table.read())
        table.compact()
        table.compact()
        (compacted_file,) = table.read().inputFiles()
        assert (
            collect_sorted_rows(table.read())
            == collect_sorted_rows(spark.read.parquet(compacted_file))
            == rows_before
        )

    def test_failed_rewrite_preserves_existing_rows(self, spark, table):
        failing_df = spark.range(1).selectExpr(
            "string(raise_error(string(id))) AS fingerprint"
        )
        with pytest.raises(PySparkException):
            table.delete(failing_df)
        assert collect_sorted_rows(JobsTable(spark, table.path).read()) == [
            self.COOK,
            self.NURSE,
        ]

    @pytest.mark.parametrize("slow_write", ["insert", "compaction"])
    def test_write_fails_when_concurrent_insert_commits_first(
        self, spark, table, monkeypatch, slow_write
    ):
        clerk_df = create_dataframe(
            spark, [make_listing("Clerk")], schemas.LISTING_SCHEMA
        )

        def write_with_concurrent_insert(writer: DataFrameWriter, path: str) -> None:
            monkeypatch.undo()
            writer.parquet(path)
            table.insert_new(clerk_df)

        monkeypatch.setattr(DataFrameWriter, "parquet", write_with_concurrent_insert)
        write = {
            "insert": lambda: table.insert_new(clerk_df),
            "compaction": table.compact,
        }[slow_write]
        with pytest.raises(ConcurrentWriteError):
            write()
        assert collect_sorted_rows(table.read()) == [
            job("Clerk"),
            self.COOK,
            self.NURSE,
        ]

    def test_adopted_source_files_are_not_modified(self, spark, tmp_path):
        source = tmp_path / "source"
        create_dataframe(spark, [self.COOK, self.NURSE], "jobs").write.parquet(
            str(source)
        )
        files_before = list_files_recursively(source)
        table = JobsTable.adopt(spark, str(tmp_path / "adopted"), str(source))
        table.delete(create_dataframe(spark, [(self.COOK[4],)], "fingerprint string"))
        assert collect_sorted_rows(table.read()) == [self.NURSE]
        assert list_files_recursively(source) == files_before

    def test_external_column_names_are_normalized(self, spark):
        column_names = "JobTitle Company Location Url FingerPrint Posting PostingFingerPrint".split()
        external_df = (
            create_dataframe(spark, [self.COOK], "jobs")
            .toDF(*column_names)
            .select(*sorted(column_names))
        )
        assert collect_sorted_rows(
            normalize_job_columns(external_df), *schemas.JOB_COLUMNS
        ) == [self.COOK]
        with pytest.raises(ValueError, match="job_location"):
            normalize_job_columns(external_df.drop("Location"))


def read_values_in_offset_order(topic: FileTopic) -> list[str]:
    return [
        value
        for _, value in collect_sorted_rows(
            topic.read(), "msg_offset", "string(msg_value)"
        )
    ]


class TestFileTopic:
    @pytest.fixture
    def topic(self, spark, tmp_path) -> FileTopic:
        return FileTopic(spark, str(tmp_path / "topic"))

    def test_offsets_increase_across_sends(self, spark, topic):
        for values in ("ba", "", "dc"):
            topic.send(
                create_dataframe(spark, [(None, v) for v in values], MESSAGE_SCHEMA),
                order_by=["msg_value"],
            )
        assert read_values_in_offset_order(topic) == list("abcd")
        assert collect_sorted_rows(topic.read(), "max(msg_offset) + 1") == [
            (topic.end_position(),)
        ]

    def test_named_send_is_idempotent_and_recreate_clears_topic(self, spark, topic):
        for value in "ab":
            topic.send(
                create_dataframe(spark, [("key", value)], MESSAGE_SCHEMA), "batch"
            )
        assert read_values_in_offset_order(topic) == ["a"]
        topic.recreate()
        assert read_values_in_offset_order(topic) == []

    def test_saved_offset_skips_no_records_after_recreate(self, spark, topic):
        topic.send(create_dataframe(spark, [("key", "old")], MESSAGE_SCHEMA))
        saved_offset = topic.end_position()
        topic.recreate()
        topic.recreate()
        topic.send(create_dataframe(spark, [("key", "new")], MESSAGE_SCHEMA))
        assert collect_sorted_rows(topic.read(), f"msg_offset >= {saved_offset}") == [
            (True,)
        ]

    def test_max_records_can_be_smaller_than_segment_size(self, spark, tmp_path):
        topic = FileTopic(spark, f"{tmp_path}/é 100%")
        topic.send(
            create_dataframe(
                spark, [(None, str(index)) for index in range(12)], MESSAGE_SCHEMA
            )
        )
        batches = drain_in_batches(
            topic, RunOptions(f"{tmp_path}/progress", max_records=5)
        )
        assert collect_sorted_rows(batches, "batch_no", "input_rows") == [
            (0, 5),
            (1, 5),
            (2, 2),
        ]

    def test_partitioned_topic_preserves_per_key_order_and_partition_count(
        self, spark, tmp_path
    ):
        topic = PartitionedTopic(spark, f"{tmp_path}/topic", 3)
        messages = [
            ([None, "", *"abcde"][index % 7], f"{index:02}") for index in range(40)
        ]
        for chunk in (messages[:25], messages[25:]):
            topic.send(
                create_dataframe(spark, chunk[::-1], MESSAGE_SCHEMA),
                order_by=["msg_value"],
            )
        partition_logs = [
            [v for k, v in messages if int(sha256(k or "")[:2], 16) % 3 == n]
            for n in range(3)
        ]
        assert collect_sorted_rows(
            topic.read(), "msg_partition", "msg_offset", "string(msg_value)"
        ) == [
            (index, *entry)
            for index, log in enumerate(partition_logs)
            for entry in enumerate(log)
        ]
        batches = drain_in_batches(
            topic, RunOptions(f"{tmp_path}/progress", max_records=16)
        )
        assert collect_sorted_rows(batches, "batch_no", "input_rows") == [
            (0, 16),
            (1, 16),
            (2, 8),
        ]
        topic.recreate()
        assert topic.end_position() == list(map(len, partition_logs))
        with pytest.raises(ValueError, match="3 partitions"):
            FileTopic(spark, f"{tmp_path}/topic").read()


class TestListingFiles:
    def publish(self, spark, tmp_path, files: dict[str, str]) -> list[str]:
        folder = str(tmp_path / "files")
        topic = FileTopic(spark, str(tmp_path / "topic"))
        write_text_files(
            create_dataframe(
                spark, files.items(), "file_path string, file_text string"
            ),
            folder,
        )
        publish_files(folder, topic)
        return read_values_in_offset_order(topic)

    def test_every_line_of_every_csv_file_is_published(self, spark, tmp_path):
        files = {
            "a/0.csv": "one\r\n\r\ntwo\rone",
            "a/empty.csv": "",
            "a/0.CSV": "no",
            "a/0.csv.bak": "no",
            "a/mark.csv": "\ufeffmarked\n",
        }
        lines = self.publish(spark, tmp_path, files)
        assert sorted(lines) == ["", "one", "one", "two", "\ufeffmarked"]

    def test_special_character_paths_are_handled_without_path_traversal(
        self, spark, tmp_path
    ):
        paths = [
            "_a/.b.csv",
            "../up.csv",
            "c:d/é f.csv",
            "x=1/[0]*{a,b}?.csv",
            "%5F.csv",
            "_.csv",
        ]
        lines = self.publish(spark, tmp_path, {path: path for path in paths})
        assert sorted(lines) == sorted(paths)
        assert sorted(path.name for path in tmp_path.iterdir()) == ["files", "topic"]

    def test_rerun_overwrites_files_and_preserves_scrape_order(self, spark, tmp_path):
        self.publish(spark, tmp_path, {"run-10/0.csv": "old\n"})
        files = {
            "run-10/0.csv": "d\n",
            "run-9/100.csv": "c\n",
            "run-9/20.csv": "b\na\n",
        }
        assert self.publish(spark, tmp_path, files) == list("bacd")

    @pytest.mark.parametrize("as_stream", [False, True])
    def test_hidden_files_are_published(self, spark, tmp_path, as_stream):
        names = [
            "run-1/0.csv",
            "_old/10.csv",
            "run-1/_20.csv",
            "run-1/.30.csv",
            "a.csv/b/40.csv",
        ]
        for name in names:
            (tmp_path / "files" / name).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / "files" / name).write_text(name)
        topic = FileTopic(spark, f"{tmp_path}/topic")
        if as_stream:
            publish_new_files(
                f"{tmp_path}/files", topic, RunOptions(f"{tmp_path}/progress")
            )
        else:
            publish_files(f"{tmp_path}/files", topic)
        assert sorted(read_values_in_offset_order(topic)) == sorted(names)

    def test_shorter_rerun_leaves_no_stale_files_to_publish(self, spark, tmp_path):
        for crawl_id, titles in ((1, "ABC"), (2, "D"), (1, "AAC")):
            pages = [
                (n, crawl_id, 10 * n, "url", START, make_result_page(card(title)))
                for n, title in enumerate(titles)
            ]
            files = listing_files(create_dataframe(spark, pages, "result_pages"))
            write_listing_files(materialize(files), f"{tmp_path}/files")
        assert self.publish(spark, tmp_path, {}) == [
            make_csv_line(make_listing(title)) for title in "AAD"
        ]
