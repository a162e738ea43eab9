"""End-to-end tests for configuration, pipeline stages and the CLI."""

from pathlib import Path

import pytest

from jobloom.cli import main
from jobloom.queries.collecting import PAGES_TO_ENRICHED_JOBS_SQL
from jobloom.settings import Config, Settings, parse_settings
from jobloom.sources.clients import HttpClient
from jobloom.sources.jobs_table import JobsTable, TableNotFoundError
from jobloom.sources.topics import FileTopic
from jobloom.stages import FROM_STORED_PAGES, STAGES, run_stages, tail
from tests.fakes import FakeJobBoard, CallLog
from tests.support import (
    assert_equals_sql,
    at,
    make_fetch_attempt,
    card,
    create_dataframe,
    job,
    make_csv_line,
    make_listing,
    make_kafka_record,
    make_result_page,
    collect_sorted_rows,
)


@pytest.fixture
def jobloom(spark, tmp_path):
    """Return a CLI runner that uses ``tmp_path`` as the home directory."""
    return lambda command: main([*command.split(), "--set", f"home={tmp_path}"])


def test_stage_config_overrides_shared_sections(tmp_path):
    config_path = tmp_path / "collector.ini"
    config_path.write_text(
        "[default]\nhome = /data\nmax_records = 100\nbootstrap.servers = [::1]:9092\n"
        "[consumer]\ngroup.id = readers\nmax_records = 50\n"
        "[fetch]\nmax_records = 1\njobs_table = hdfs://other/jobs\n"
        "fetcher = jobloom.sources.clients:HttpClient\n"
    )
    config = Config.from_file(str(config_path))
    ingest = config.for_stage("ingest")
    fetch = config.for_stage("fetch", reset=True)
    assert (ingest.max_records, ingest.reset, ingest.fetcher) == (50, False, None)
    assert (fetch.max_records, fetch.reset, fetch.fetcher) == (1, True, HttpClient())
    assert fetch.kafka == {"bootstrap.servers": "[::1]:9092", "group.id": "readers"}
    assert ingest.locate(ingest.jobs_table) == "/data/jobs"
    assert fetch.locate(fetch.jobs_table) == "hdfs://other/jobs"


def test_example_config_is_valid():
    config = Config.from_file(
        str(Path(__file__).parents[1] / "examples" / "collector.ini")
    )
    assert all(config.for_stage(stage) for stage in STAGES)


@pytest.mark.parametrize(
    "texts", [{"hom": "/data"}, {"reset": "maybe"}, {"max_records": "many"}]
)
def test_rejects_invalid_settings(texts):
    with pytest.raises(ValueError):
        parse_settings(texts)


def test_pipeline_runs_from_searches_to_postings(spark, tmp_path):
    create_dataframe(spark, [(1, "cook", None)], "searches").write.parquet(
        f"{tmp_path}/searches"
    )
    results = {
        "cook": [
            make_result_page(card("Cook"), card("Chef")),
            make_result_page(card("Cook")),
        ]
    }
    board = FakeJobBoard(results, CallLog(tmp_path / "journal"))
    config = Config({"home": str(tmp_path), "fetcher": board, "pause_seconds": (0, 0)})
    run_stages(spark, config, ["crawl", *FROM_STORED_PAGES])
    assert collect_sorted_rows(JobsTable(spark, f"{tmp_path}/jobs").read()) == [
        job("Chef", "<p>Chef</p>"),
        job("Cook", "<p>Cook</p>"),
    ]


def test_rerun_after_compaction_is_idempotent(spark, jobloom, tmp_path, odd_dir):
    run_command = (
        f"run --set result_pages={odd_dir}/result_pages.parquet"
        f" --set posting_pages={odd_dir}/posting_pages.parquet"
    )
    jobloom(run_command)
    requests = collect_sorted_rows(
        FileTopic(spark, f"{tmp_path}/topics/work_topic").read()
    )
    jobloom("compact")
    jobloom(run_command)
    jobloom(f"export-jobs {tmp_path}/export")
    assert_equals_sql(
        spark.read.parquet(f"{tmp_path}/export"), PAGES_TO_ENRICHED_JOBS_SQL, odd_dir
    )
    assert (
        collect_sorted_rows(FileTopic(spark, f"{tmp_path}/topics/work_topic").read())
        == requests
    )


@pytest.mark.parametrize(("limit", "partitions"), [(1, 1), (100, 3)])
def test_ingestion_with_batch_limit_and_in_place_maintenance(
    spark, jobloom, tmp_path, limit, partitions
):
    day_offsets = {"Baker": 0, "Cook": 40, "Nurse": 41}
    records = [
        make_kafka_record(n, make_csv_line(make_listing(title)), time=at(days=n))
        for title, n in day_offsets.items()
    ]
    create_dataframe(spark, records, "listing_topic").write.parquet(f"{tmp_path}/dump")
    pages = [
        make_fetch_attempt(1, make_listing("Cook")[3], "page"),
        make_fetch_attempt(2, make_listing("Nurse")[3], ""),
    ]
    create_dataframe(spark, pages, "posting_pages").write.parquet(
        f"{tmp_path}/posting_pages"
    )
    (tmp_path / "collector.ini").write_text(
        f"[default]\nmax_records = {limit}\npartitions = {partitions}\n"
        "[ingest]\ntopic_dump = dump\n[expire]\ntopic_dump = dump\n"
    )

    def run_and_read_jobs(stages: str) -> list[tuple]:
        jobloom(f"run {stages} --config {tmp_path}/collector.ini")
        return collect_sorted_rows(JobsTable(spark, f"{tmp_path}/jobs").read())

    cook_job = job("Cook", "page")
    assert run_and_read_jobs("ingest queue fetch") == [
        job("Baker"),
        cook_job,
        job("Nurse", ""),
    ]
    assert run_and_read_jobs("expire refresh clean report") == [cook_job, job("Nurse")]
    coverage_df = spark.read.parquet(f"{tmp_path}/reports/posting_coverage_rollup")
    assert collect_sorted_rows(
        coverage_df.filter("company IS NULL"), "job_count", "fetched"
    ) == [(2, 1)]

    refetched_df = create_dataframe(
        spark,
        [make_fetch_attempt(3, make_listing("Nurse")[3], "at last")],
        "posting_pages",
    )
    refetched_df.write.mode("append").parquet(f"{tmp_path}/posting_pages")
    assert run_and_read_jobs("ingest queue fetch") == [
        cook_job,
        job("Nurse", "at last"),
    ]


def test_stage_failure_skips_downstream_stages(jobloom, tmp_path):
    with pytest.raises(FileNotFoundError, match="listing_files"):
        jobloom("run publish ingest")
    assert list(tmp_path.iterdir()) == []


def test_fetch_requires_jobs_table(jobloom):
    with pytest.raises(TableNotFoundError):
        jobloom("fetch --reset")


def test_rejects_unknown_stages_before_execution(jobloom, tmp_path):
    with pytest.raises(ValueError, match="fletch"):
        jobloom("run ingest fletch")
    assert list(tmp_path.iterdir()) == []


def test_publishes_only_new_files(spark, jobloom, tmp_path):
    (tmp_path / "listing_files").mkdir()
    for name in "ab":
        (tmp_path / "listing_files" / f"{name}.csv").write_text(name)
        jobloom("publish --set new_files_only=yes")
    topic = FileTopic(spark, f"{tmp_path}/topics/listing_topic")
    assert collect_sorted_rows(topic.read(), "string(msg_value)") == [("a",), ("b",)]
    jobloom("init-topic --topic listing_topic")
    assert topic.read().isEmpty()


def test_tail_resumes_from_consumer_group_offset(spark, jobloom, tmp_path, capsys):
    def run_tail(arguments: str) -> list[str]:
        jobloom(f"tail --console --topic news {arguments}")
        return capsys.readouterr().out.splitlines()

    first_line = "Consumed message from news, key = None, value = one"
    second_line = "Consumed message from news, key = k, value = None"
    topic = FileTopic(spark, f"{tmp_path}/topics/news")
    topic.forward(create_dataframe(spark, [make_kafka_record(4, "one")], "work_topic"))
    assert run_tail("--group a") == [first_line, "0:5"]
    topic.forward(
        create_dataframe(spark, [make_kafka_record(9, None, "k")], "work_topic")
    )
    assert run_tail("--group a") == [second_line, "0:10"]
    assert run_tail("--group a") == ["0:10"]
    assert (
        run_tail("--group b")
        == run_tail("--group a --reset")
        == [first_line, second_line, "0:10"]
    )


def test_tail_polls_topic_until_idle_timeout(spark, tmp_path):
    topic = FileTopic(spark, f"{tmp_path}/topics/news")
    offset_history = []
    for offsets in tail(spark, Settings(str(tmp_path), idle_seconds=0.2), "a", "news"):
        if not offset_history:
            topic.forward(
                create_dataframe(spark, [make_kafka_record(4, "one")], "work_topic")
            )
        offset_history.append(offsets)
    assert offset_history == [{}, {0: 5}]


def test_imports_existing_jobs_table(spark, jobloom, tmp_path):
    jobs_df = create_dataframe(spark, [job("Cook", "page")], "jobs")
    jobs_df.withColumnRenamed("job_location", "Location").write.orc(f"{tmp_path}/old")
    jobloom(f"import-jobs {tmp_path}/old --format orc")
    assert collect_sorted_rows(
        JobsTable(spark, f"{tmp_path}/jobs").read()
    ) == collect_sorted_rows(jobs_df)


def test_query_writes_or_prints_results(spark, tmp_path, odd_dir, capsys):
    main(
        ["query", "search_page_urls", "--data", odd_dir, "--output", f"{tmp_path}/urls"]
    )
    assert spark.read.parquet(f"{tmp_path}/urls").count() == 9 * 90
    main(["query", "search_page_urls", "--data", odd_dir])
    assert "page_start" in capsys.readouterr().out
