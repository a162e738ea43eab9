"""Crawl job that fetches the result pages of saved searches from the web or a stored site."""

import random
import time
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from jobloom.functions.cards import extract_job_cards
from jobloom.functions.urls import (
    DEFAULT_ORIGIN,
    LAST_PAGE_START,
    PAGE_STEP,
    search_url,
)
from jobloom.operators.dedup import first_per_key
from jobloom.operators.fetch import Fetcher, with_fetched_html
from jobloom.operators.joins import skew_join
from jobloom.operators.running import with_running_aggregates
from jobloom.operators.sizing import limit_arrow_batch_size
from jobloom.plans.scrape import with_file_columns, write_listing_files
from jobloom.session import materialize
from jobloom.sources.filesystem import Location
from jobloom.sources.tables import read_table

# Takes crawls with the next ``url`` to fetch, plus that page's offset, and adds an ``html`` column.
SiteFetcher = Callable[[DataFrame, int], DataFrame]
PauseRange = tuple[float, float]

LIVE_PAUSE_SECONDS = (2.0, 5.0)
NO_PAUSE = (0.0, 0.0)

_ID_BUCKETS = 1024


def crawl_site(
    crawls: DataFrame,
    site_fetcher: SiteFetcher,
    origin: str = DEFAULT_ORIGIN,
    pause_seconds: PauseRange = NO_PAUSE,
    last_page_start: int = LAST_PAGE_START,
) -> DataFrame:
    """Run ``crawls`` and return each fetched page with its ``cards`` and ``new_listings`` count.

    All crawls advance one offset per iteration, with a random pause in between. A crawl stops after
    its first page with no new listings, so a missing, failed or blocked page ends only that crawl.
    Each iteration is materialized before the next, so earlier pages survive executor loss. Each
    crawl tracks the fingerprints it has seen; the 90-page limit bounds this state.
    """
    url = search_url("term", "place", "page_start", origin)
    cards = extract_job_cards("html", origin)
    unseen = F.array_except("cards.fingerprint", "seen")
    progress = {
        "new_listings": F.size(unseen).cast("bigint"),
        "seen": F.concat("seen", unseen),
    }
    active = crawls.selectExpr(
        "*", "0 AS page_start", "CAST(array() AS array<string>) AS seen"
    )
    files = []
    for page_start in range(0, last_page_start + 1, PAGE_STEP):
        if page_start:
            time.sleep(random.uniform(*pause_seconds))
        fetched = limit_arrow_batch_size(
            site_fetcher(active.withColumn("url", url), page_start)
        )
        # explode() prevents the optimizer from re-parsing a page for each reference to its cards.
        pages = fetched.withColumn("cards", F.explode(F.array(cards))).drop("html")
        observation = Observation()
        pages = pages.withColumns(progress).observe(
            observation, F.sum("new_listings").alias("new")
        )
        batch = materialize(pages)
        files += batch.inputFiles()
        if not observation.get.get("new"):
            break
        active = batch.filter("new_listings > 0").select(*active.columns)
        active = active.withColumn("page_start", F.col("page_start") + PAGE_STEP)
    return (
        crawls.sparkSession.read.schema(batch.schema)
        .parquet(*map(unquote, files))
        .drop("seen")
    )


def crawl_searches(
    searches: DataFrame,
    fetcher: Fetcher,
    crawls_path: str,
    pages_path: str,
    origin: str = DEFAULT_ORIGIN,
    pause_seconds: PauseRange = LIVE_PAUSE_SECONDS,
    last_page_start: int = LAST_PAGE_START,
) -> None:
    """Crawl every search once on the web, and append the crawls and pages to two Parquet folders.

    Pages that fail to load are stored with null ``html``.
    """
    spark = searches.sparkSession
    crawl_id = _generate_ids(
        "search_id", _get_next_id(spark, "crawls", crawls_path, "crawl_id")
    )
    crawls = materialize(
        searches.withColumns({"crawl_id": crawl_id, "started_at": F.now()})
    )
    crawls.select("crawl_id", "search_id", "started_at").write.mode("append").parquet(
        crawls_path
    )
    next_page_id = _get_next_id(spark, "result_pages", pages_path, "page_id")

    def fetch_pages(requests: DataFrame, page_start: int) -> DataFrame:
        nonlocal next_page_id
        metadata_cols = {
            "page_id": _generate_ids("crawl_id", next_page_id),
            "fetched_at": F.now(),
        }
        pages = materialize(
            with_fetched_html(requests.withColumns(metadata_cols), fetcher)
        )
        output = pages.select(
            "page_id", "crawl_id", "page_start", "url", "fetched_at", "html"
        )
        output.write.mode("append").parquet(pages_path)
        next_page_id = pages.agg(F.max("page_id") + 1).first()[0]
        return pages

    crawl_site(crawls, fetch_pages, origin, pause_seconds, last_page_start)


def crawl_stored_site(
    searches: DataFrame,
    crawls: DataFrame,
    site_pages: DataFrame,
    output_dir: str,
    origin: str = DEFAULT_ORIGIN,
    pause_seconds: PauseRange = NO_PAUSE,
) -> DataFrame:
    """Run each crawl of a known search against the stored site as of the crawl's start time.

    Writes one listing file per fetched page, replacing that crawl's existing files. Returns
    crawl_id, page_start, url, version_id, listings, new_listings and file_text for those pages.
    """
    crawls = skew_join(crawls, searches, "search_id", spread_by="crawl_id", how="inner")
    crawls = materialize(
        crawls.join(
            _get_versions_at_crawl_start(crawls, site_pages, origin), "crawl_id"
        )
    )
    pages = crawl_site(
        crawls, _make_stored_site_fetcher(site_pages, crawls), origin, pause_seconds
    )
    files = materialize(with_file_columns(pages.drop("versions")))
    write_listing_files(files, output_dir)
    return files.select(
        "crawl_id",
        "page_start",
        "url",
        "version_id",
        "listings",
        "new_listings",
        "file_text",
    )


def _get_versions_at_crawl_start(
    crawls: DataFrame, site_pages: DataFrame, origin: str
) -> DataFrame:
    """Map each crawl's page offsets to the ``versions`` live at its start, without reading HTML."""
    offsets = F.explode(F.sequence(F.lit(0), F.lit(LAST_PAGE_START), F.lit(PAGE_STEP)))
    url = search_url("term", "place", "page_start", origin).alias("url")
    page_urls = crawls.withColumn("page_start", offsets).select(
        "crawl_id", "page_start", url, F.col("started_at").alias("live_from")
    )
    versions = site_pages.select("url", "live_from", "version_id").distinct()
    timeline = with_running_aggregates(
        versions.unionByName(page_urls, allowMissingColumns=True),
        {
            "live": (
                F.max,
                F.expr("if(crawl_id IS NULL, struct(live_from, version_id), NULL)"),
            )
        },
        key=["url"],
        order=["live_from", "crawl_id", "version_id"],
    )
    version_map = "map_from_entries(collect_list(struct(page_start, live.version_id))) AS versions"
    return (
        timeline.filter("crawl_id IS NOT NULL")
        .groupBy("crawl_id")
        .agg(F.expr(version_map))
    )


def _make_stored_site_fetcher(site_pages: DataFrame, crawls: DataFrame) -> SiteFetcher:
    """Build a fetcher for each crawl's ``versions``, sorting pages by offset for data skipping."""
    required = crawls.selectExpr(
        "explode(versions) AS (at_offset, version_id)"
    ).distinct()
    pages = first_per_key(
        site_pages.select("version_id", "html"), ["version_id"], ["version_id"]
    )
    pages = materialize(
        pages.join(required, "version_id").orderBy("at_offset", "version_id")
    )
    version = F.expr("try_element_at(versions, page_start)")

    def fetch_pages(requests: DataFrame, page_start: int) -> DataFrame:
        offset_pages = pages.filter(f"at_offset = {page_start}")
        return requests.withColumn("version_id", version).join(
            offset_pages, "version_id", "left"
        )

    return fetch_pages


def _generate_ids(unique_col: str, start_id: int) -> Column:
    """Generate unique IDs from ``start_id`` with few gaps, numbering buckets in parallel."""
    bucket = F.pmod(unique_col, F.lit(_ID_BUCKETS))
    row_number = (
        F.row_number()
        .over(Window.partitionBy(bucket).orderBy(unique_col))
        .cast("bigint")
    )
    return (row_number - 1) * _ID_BUCKETS + bucket + start_id


def _get_next_id(spark: SparkSession, table: str, path: str, id_col: str) -> int:
    if not Location(spark, path).exists():
        return 0
    return read_table(spark, table, path).agg(F.max(id_col) + 1).first()[0] or 0
