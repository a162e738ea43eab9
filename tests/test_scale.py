"""Test behavior required at cluster scale: skew handling, scan pruning and safe task retries."""

import re
import time

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobloom.operators.joins import anti_join, skew_join, prefilter_by_keys
from jobloom.operators.records import deduplicate_listings
from jobloom.operators.sets import member_pairs
from jobloom.plans import jobs, market, requests, scrape, sketches
from jobloom.session import materialize, session_settings
from jobloom.sources.jobs_table import JobsTable
from jobloom.sources.pages import make_archive_page_source
from jobloom.sources.tables import Tables
from jobloom.sources.text_files import list_listing_files, read_lines, write_text_files
from jobloom.sources.topics import CapturedTopic, FileTopic
from jobloom.streaming.fetch import start_fetch
from jobloom.streaming.monitors import drain_in_batches
from jobloom.streaming.runner import RunOptions
from tests.fakes import fail_first_attempt
from tests.support import (
    START,
    card,
    executed_plans,
    create_dataframe,
    get_physical_plan,
    make_result_page,
    collect_sorted_rows,
    sha256,
)

NUM_ROWS = 60_000
NUM_TASKS = 32
# Avoid the shuffle that repartitions small inputs across cores, since large inputs skip it.
LOW_OPEN_COST_CONF = {"spark.sql.files.openCostInBytes": "1"}


@pytest.fixture
def many_tasks(spark, as_if_large):
    with session_settings(spark, {"spark.sql.shuffle.partitions": str(NUM_TASKS)}):
        yield


@pytest.fixture
def tables(spark, captured_dir) -> Tables:
    return Tables(spark, captured_dir)


@pytest.fixture
def equal_requests(spark) -> DataFrame:
    return spark.range(NUM_ROWS).selectExpr(
        "id AS msg_offset",
        "timestamp_seconds(10) AS msg_time",
        "binary(NULL) AS msg_key",
        "binary('hot') AS msg_value",
    )


def get_max_task_share(df: DataFrame) -> float:
    rows_per_task = (
        materialize(df.withColumn("task", F.spark_partition_id()))
        .groupBy("task")
        .count()
    )
    return rows_per_task.selectExpr("max(count) / sum(count)").first()[0]


def get_scanned_columns(df: DataFrame) -> list[set[str]]:
    scans = re.findall(r"FileScan parquet \[([^]]*)]", get_physical_plan(df))
    return [set(re.findall(r"(\w+)#", scan)) for scan in scans]


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_skew_join_distributes_hot_key_and_preserves_rows(spark, many_tasks, hot_key):
    skewed_df = spark.range(NUM_ROWS).selectExpr(
        "id", f"if(id % 2 = 0, {hot_key}, id % 1000) AS key"
    )
    lookup_df = spark.range(900).selectExpr("int(id) AS key", "-id AS value")
    joined_df = skew_join(skewed_df, lookup_df, "key", spread_by="id")
    assert get_max_task_share(joined_df) < 0.15
    correct_count_sql = "count_if(value <=> if(key < 900, -key, NULL))"
    assert collect_sorted_rows(
        joined_df, "count(*)", "count(DISTINCT id)", correct_count_sql
    ) == [(NUM_ROWS, NUM_ROWS, NUM_ROWS)]


def test_fetch_latency_avoids_skew_on_identical_url_and_timestamp(
    spark, equal_requests, many_tasks
):
    attempts = spark.range(3).selectExpr(
        "id AS fetch_id",
        "'hot' AS url",
        "timestamp_seconds(id * 11) AS fetched_at",
        "'' AS html",
    )
    latencies = requests.compute_fetch_latency(equal_requests, attempts)
    assert get_max_task_share(latencies) < 0.1
    assert collect_sorted_rows(latencies.groupBy("fetch_id", "wait_us").count()) == [
        (1, 1_000_000, NUM_ROWS)
    ]


@pytest.mark.parametrize(("limit", "rows_left"), [("800", 50), ("799", NUM_ROWS)])
def test_prefilter_applies_only_when_keys_fit_broadcast_threshold(
    spark, limit, rows_left
):
    target_df = spark.range(NUM_ROWS)
    batch_df = spark.range(NUM_ROWS - 50, NUM_ROWS + 50).selectExpr("int(id) AS id")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        assert prefilter_by_keys(target_df, batch_df, ["id"]).count() == rows_left
        assert collect_sorted_rows(anti_join(batch_df, target_df, ["id"])) == list(
            zip(range(NUM_ROWS, NUM_ROWS + 50))
        )


def test_read_with_few_updates_does_not_shuffle_unchanged_rows(spark, tables, tmp_path):
    table = JobsTable.adopt(spark, f"{tmp_path}/jobs", tables.path("jobs"))
    expected = collect_sorted_rows(table.read())
    expected[7] = (*expected[7][:5], "new", sha256("new"))
    table.update_postings(create_dataframe(spark, [expected[7]], "jobs"))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "8"}):
        updated_df = table.read()
        unchanged_rows_plan = get_physical_plan(updated_df).rpartition("\n   +- ")[2]
        assert (
            "LeftAnti" in unchanged_rows_plan
            and "hashpartitioning" not in unchanged_rows_plan
        )
        assert collect_sorted_rows(updated_df) == expected


def test_task_retries_do_not_write_duplicates(spark, tmp_path):
    files = spark.range(40).selectExpr(
        "id || '.csv' AS file_path", "string(id) AS file_text"
    )
    flaky_df = files.mapInArrow(fail_first_attempt, files.schema)
    with session_settings(spark, LOW_OPEN_COST_CONF):
        write_text_files(flaky_df, f"{tmp_path}/files")
    topic = FileTopic(spark, f"{tmp_path}/topic", segment_records=3)
    topic.send(flaky_df.toDF("msg_key", "msg_value"))
    lines = read_lines(
        list_listing_files(spark, f"{tmp_path}/files"), f"{tmp_path}/files"
    )
    assert collect_sorted_rows(lines) == collect_sorted_rows(files, "file_text")
    assert collect_sorted_rows(
        topic.read(), "string(msg_value)"
    ) == collect_sorted_rows(files, "file_text")


def test_batch_count_is_independent_of_task_count(equal_requests, many_tasks, tmp_path):
    limit = NUM_ROWS // 2
    topic = FileTopic(equal_requests.sparkSession, f"{tmp_path}/topic")
    topic.forward(equal_requests)
    batches = drain_in_batches(
        topic, RunOptions(f"{tmp_path}/progress", max_records=limit)
    )
    assert collect_sorted_rows(batches) == [
        (0, 0, limit - 1, limit),
        (1, limit, NUM_ROWS - 1, limit),
    ]


def test_later_fetch_batches_avoid_full_topic_and_archive_scans(
    spark, tables, tmp_path
):
    table = JobsTable.adopt(spark, f"{tmp_path}/jobs", tables.path("jobs"))
    topic = CapturedTopic(spark, tables.path("work_topic"))
    options = RunOptions(f"{tmp_path}/progress", True, -(-topic.read().count() // 4))
    no_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with session_settings(spark, no_broadcast_conf), executed_plans(spark) as plans:
        start_fetch(
            topic,
            table,
            make_archive_page_source(tables.read("posting_pages")),
            options,
        ).wait()

    merge_indices = [
        index for index, plan in enumerate(plans) if "/updates/_staging" in plan
    ]
    later_plans = "".join(plans[merge_indices[1] :])
    assert len(merge_indices) == 4 and "posting_pages" not in later_plans
    assert (
        later_plans.count("work_topic.parquet")
        == later_plans.count("LessThanOrEqual(msg_offset")
        > 0
    )
    for index in merge_indices:
        final_plan = plans[index].partition("== Initial Plan ==")[0]
        exchange_ids = re.findall(
            r"\((\d+)\) Exchange\nInput.*(?:html|posting)#", plans[index]
        )
        assert (
            sum(
                f"Exchange ({exchange_id})" in final_plan
                for exchange_id in exchange_ids
            )
            <= 1
        )


def test_small_batch_prunes_deduplicated_archive_to_one_bucket(spark, tables):
    page_source = make_archive_page_source(tables.read("posting_pages"))
    requested_urls = materialize(
        tables.read("posting_pages").dropna(subset="html").select("url").limit(1)
    )
    first_df, second_df = (
        page_source(requested_urls, batch_name) for batch_name in ("first", "second")
    )
    assert (
        collect_sorted_rows(first_df.join(requested_urls, "url"))
        == collect_sorted_rows(second_df.join(requested_urls, "url"))
        != []
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*bucket#\d+ = \d", get_physical_plan(second_df)
    )


def test_member_pairs_distributes_large_set_across_tasks(spark, many_tasks):
    pairs = member_pairs(
        spark.range(1).selectExpr("sequence(1, 2000) AS members", "1 AS weight")
    )
    assert get_max_task_share(pairs) < 0.15
    assert collect_sorted_rows(pairs, "count_if(a < b)", "count(DISTINCT a, b)") == [
        (1_999_000, 1_999_000)
    ]


def test_find_frequent_listings_uses_no_python_udfs(tables):
    plan = get_physical_plan(
        sketches.find_frequent_listings(tables.read("listing_topic"))
    )
    assert "Arrow" not in plan and "Python" not in plan


def test_listings_are_deduplicated_map_side_before_single_shuffle(tables):
    plan = get_physical_plan(deduplicate_listings(tables.read("listing_topic")))
    _, before_shuffle = plan.split("Exchange")
    assert re.search(r"WindowGroupLimit .* Partial", before_shuffle)


def test_pages_are_parsed_once_and_html_is_not_shuffled(spark, tables):
    with session_settings(spark, LOW_OPEN_COST_CONF):
        plan = get_physical_plan(scrape.listing_files(tables.read("result_pages")))
    after_parsing, before_parsing = plan.split("ArrowEvalPython")
    assert "html" not in after_parsing
    assert "Exchange" not in before_parsing


@pytest.mark.parametrize("report", [market.top_companies, jobs.coverage_rollup])
def test_reports_prune_unused_columns(tables, report):
    scans = get_scanned_columns(report(tables.read("jobs")))
    assert scans and all(
        columns <= {"company", "job_location", "posting"} for columns in scans
    )


def test_page_with_many_cards_avoids_quadratic_runtime(spark):
    page = make_result_page(*(card(f"Job {index % 30_000}") for index in range(40_000)))
    start_time = time.monotonic()
    files = scrape.listing_files(
        create_dataframe(spark, [(1, 1, 0, "url", START, page)], "result_pages")
    )
    assert collect_sorted_rows(
        files, "page_start", "listings", "left(file_text, 7)"
    ) == [
        (0, 30_000, '"Job 0"'),
        (10, 0, ""),
    ]
    assert time.monotonic() - start_time < 60
