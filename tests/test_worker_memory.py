"""Test that Python workers buffer only a few megabytes of text, regardless of task input size.

All pages and files in these tests are synthetic.
"""

from collections.abc import Iterator

import pyarrow as pa
import pytest
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobloom.functions.elements import parse_html
from jobloom.plans import crawls, market, scrape
from jobloom.plans.crawler import crawl_site
from jobloom.session import materialize, session_settings
from jobloom.sources.text_files import list_listing_files, read_lines, write_text_files
from tests.support import card, make_result_page, collect_sorted_rows

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
NUM_PAGES = 200
PAGE_BYTES = 100_000
MAX_EXPECTED_BATCH_BYTES = 5 << 20
EXPECTED_TITLES = [(page_id, f"Job {page_id}") for page_id in range(NUM_PAGES)]


def make_page_html() -> Column:
    """Build a padded HTML page with one job card whose title contains the row's ``id``."""
    prefix, suffix = map(
        F.lit, make_result_page(card("Job #", href="/view")).split("#")
    )
    return F.concat(
        prefix, F.expr("string(id)"), suffix, F.repeat(F.lit(" "), PAGE_BYTES)
    )


@pytest.fixture
def pages(spark) -> Iterator[DataFrame]:
    """Yield 20 MB of pages in a single partition, with the Arrow batch byte limit unset."""
    with session_settings(spark, {"spark.sql.files.openCostInBytes": "1"}):
        spark.conf.unset(MAX_BATCH_BYTES_KEY)
        yield spark.range(NUM_PAGES, numPartitions=1).withColumn(
            "html", make_page_html()
        )


def measure_batch_bytes(column: str) -> Column:
    """Return the size in bytes of the Arrow batch in which each value is passed to Python."""

    @F.arrow_udf("bigint")
    def get_batch_bytes(values: pa.Array) -> pa.Array:
        return pa.repeat(values.nbytes, len(values))

    return get_batch_bytes(column)


def crawl_pages(pages: DataFrame) -> DataFrame:
    def fetch_pages(requests_df: DataFrame, page_start: int) -> DataFrame:
        return requests_df.withColumn("html", make_page_html()).withColumn(
            "batch", measure_batch_bytes("html")
        )

    searches_df = pages.selectExpr("id", "'cook' AS term", "'Remote' AS place")
    return crawl_site(searches_df, fetch_pages, last_page_start=0)


def test_crawl_step_reads_all_pages_in_small_batches(pages):
    crawled_df = crawl_pages(pages)
    assert (
        sorted(collect_sorted_rows(crawled_df, "id", "explode(cards.job_title)"))
        == EXPECTED_TITLES
    )
    assert crawled_df.agg(F.max("batch")).first()[0] < MAX_EXPECTED_BATCH_BYTES


def test_configured_batch_limit_is_preserved_and_oversized_pages_are_not_split(
    spark, pages
):
    with session_settings(spark, {MAX_BATCH_BYTES_KEY: "1000"}):
        configured_limit = spark.conf.get(MAX_BATCH_BYTES_KEY)
        crawled_df = crawl_pages(pages.filter("id < 3"))
        assert spark.conf.get(MAX_BATCH_BYTES_KEY) == configured_limit
    assert (
        sorted(collect_sorted_rows(crawled_df, "id", "explode(cards.job_title)"))
        == EXPECTED_TITLES[:3]
    )
    assert all(
        PAGE_BYTES < size < 2 * PAGE_BYTES
        for (size,) in collect_sorted_rows(crawled_df, "batch")
    )


def test_large_batch_is_indexed_in_small_chunks(pages):
    chunk_length = parse_html(
        "html", lambda chunk: pa.repeat(len(chunk), len(chunk)), "bigint"
    )
    chunk_sizes = [
        page_count * PAGE_BYTES
        for (page_count,) in collect_sorted_rows(pages.select(chunk_length))
    ]
    assert len(chunk_sizes) == NUM_PAGES and max(chunk_sizes) < MAX_EXPECTED_BATCH_BYTES


def test_files_are_written_from_small_batches(pages, tmp_path):
    columns = {
        "file_path": F.expr("id || '.csv'"),
        "file_text": measure_batch_bytes("html").cast("string"),
    }
    write_text_files(pages.withColumns(columns), str(tmp_path))
    batch_sizes = [int(path.read_text()) for path in tmp_path.glob("*.csv")]
    assert len(batch_sizes) == NUM_PAGES and max(batch_sizes) < MAX_EXPECTED_BATCH_BYTES


def test_stored_pages_are_scraped_in_small_batches(pages):
    scraped_df = materialize(
        scrape.with_cards(pages.withColumn("batch", measure_batch_bytes("html")))
    )
    assert (
        sorted(collect_sorted_rows(scraped_df, "id", "explode(cards.job_title)"))
        == EXPECTED_TITLES
    )
    assert scraped_df.agg(F.max("batch")).first()[0] < MAX_EXPECTED_BATCH_BYTES


@pytest.mark.parametrize(
    "report", [scrape.cards_of, crawls.layout_health, market.with_details]
)
def test_html_reports_set_session_batch_limit(pages, report):
    metadata_exprs = (
        "id AS page_id",
        "id AS crawl_id",
        "0 AS page_start",
        "now() AS fetched_at",
    )
    report(pages.selectExpr(*metadata_exprs, "html", "html AS posting"))
    assert (
        max(collect_sorted_rows(pages.select(measure_batch_bytes("html"))))[0]
        < MAX_EXPECTED_BATCH_BYTES
    )


def test_read_lines_emits_small_batches_without_splitting_long_lines(
    spark, tmp_path, monkeypatch
):
    lines = (
        [title.ljust(PAGE_BYTES) for _, title in EXPECTED_TITLES]
        + [""] * 5000
        + ["last"]
    )
    (tmp_path / "0.csv").write_text("\n".join(lines))
    files_df = materialize(list_listing_files(spark, str(tmp_path)))

    def map_in_arrow_on_driver(
        df: DataFrame, func, schema: str
    ) -> list[pa.RecordBatch]:
        return list(func(df.toArrow().to_batches()))

    monkeypatch.setattr(type(files_df), "mapInArrow", map_in_arrow_on_driver)
    batches = read_lines(files_df, str(tmp_path))
    assert max(batch.nbytes for batch in batches) < MAX_EXPECTED_BATCH_BYTES
    assert pa.Table.from_batches(batches)["value"].to_pylist() == lines
