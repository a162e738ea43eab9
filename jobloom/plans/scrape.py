"""The scrape job: build page URLs from saved searches and listing files from fetched pages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobloom.functions.cards import extract_job_cards
from jobloom.functions.lines import format_line
from jobloom.functions.urls import (
    DEFAULT_ORIGIN,
    LAST_PAGE_START,
    PAGE_STEP,
    search_url,
)
from jobloom.operators.dedup import last_per_key
from jobloom.operators.sizing import limit_arrow_batch_size, repartition_if_small
from jobloom.schemas import LISTING_COLUMNS
from jobloom.sources.filesystem import Location
from jobloom.sources.text_files import (
    LISTING_SUFFIX,
    supersede_other_files,
    write_text_files,
)


def build_page_urls(searches: DataFrame, origin: str = DEFAULT_ORIGIN) -> DataFrame:
    """Build the ``url`` of every result page that the job board serves for each search."""
    pages = searches.selectExpr(
        "*", f"explode(sequence(0, {LAST_PAGE_START}, {PAGE_STEP})) AS page_start"
    )
    url = search_url("term", "place", "page_start", origin)
    return pages.select("search_id", "page_start", url.alias("url"))


def with_cards(pages: DataFrame, origin: str = DEFAULT_ORIGIN) -> DataFrame:
    """Replace ``html`` with the much smaller ``cards`` array to reduce downstream shuffle size."""
    pages = limit_arrow_batch_size(repartition_if_small(pages))
    return pages.withColumn("cards", extract_job_cards("html", origin)).drop("html")


def cards_of(pages: DataFrame, *keep: str, origin: str = DEFAULT_ORIGIN) -> DataFrame:
    """Return one row per job card, with the ``keep`` columns, ``item_no`` and listing columns."""
    return limit_arrow_batch_size(repartition_if_small(pages)).select(
        *keep, F.inline(extract_job_cards("html", origin))
    )


def extract_distinct_cards(pages: DataFrame, origin: str = DEFAULT_ORIGIN) -> DataFrame:
    """Extract the cards for each ``page_id``, deduplicating pages stored more than once."""
    return cards_of(pages, "page_id", origin=origin).distinct()


def apply_stop_rule(pages: DataFrame, origin: str = DEFAULT_ORIGIN) -> DataFrame:
    """Return the latest fetch per crawl and page offset, annotated with the crawl's stop offset.

    A crawl is read in ascending order from offset 0 until a page has no new listings, which
    includes empty and missing pages. That offset is ``last_start``. It has a row even if the page
    is missing, in which case ``cards`` is null. ``unseen`` counts the fingerprints on a page that
    appear on no earlier page of the crawl.
    """
    is_valid_offset = F.expr(
        f"page_start BETWEEN 0 AND {LAST_PAGE_START} AND page_start % {PAGE_STEP} = 0"
    )
    # Treat pages at invalid offsets as a missing page 0, so their crawl still appears in the output.
    fetches = pages.withColumns(
        {"served": is_valid_offset, "html": F.when(is_valid_offset, F.col("html"))}
    )
    fetches = with_cards(fetches, origin)
    fetches = fetches.selectExpr(
        "* EXCEPT (page_start, cards)",
        "if(served, page_start, 0) AS page_start",
        "if(served, cards, NULL) AS cards",
    )
    latest_fetches = last_per_key(
        fetches, ["crawl_id", "page_start"], ["served", "fetched_at", "page_id"]
    )

    # After deduplication, a crawl has at most one row for each of the job board's 90 page offsets.
    crawl_window = Window.partitionBy("crawl_id")
    offset_window = crawl_window.orderBy("page_start")
    with_offsets = latest_fetches.withColumns(
        {
            "lowest": F.min("page_start").over(crawl_window),
            "next": F.lead("page_start").over(offset_window),
        }
    )
    next_offset_sql = f"page_start + {PAGE_STEP}"
    gap_filled = with_offsets.selectExpr(
        "crawl_id",
        "page_start AS loaded_start",
        "cards",
        f"""explode(array_compact(array(
                if(page_start = lowest AND lowest > 0, 0, NULL),
                page_start,
                if(next <=> {next_offset_sql} OR page_start = {LAST_PAGE_START}, NULL, {next_offset_sql})
            ))) AS page_start""",
    ).selectExpr(
        "crawl_id", "page_start", "if(page_start = loaded_start, cards, NULL) AS cards"
    )

    preceding_window = offset_window.rowsBetween(Window.unboundedPreceding, -1)
    seen_fingerprints = F.flatten(
        F.collect_list("cards.fingerprint").over(preceding_window)
    )
    unseen_count = F.coalesce(
        F.array_size(F.array_except("cards.fingerprint", seen_fingerprints)), F.lit(0)
    )
    stop_offset = F.expr(f"min(if(unseen = 0, page_start, {LAST_PAGE_START}))")
    return gap_filled.withColumn("unseen", unseen_count).withColumn(
        "last_start", stop_offset.over(crawl_window)
    )


def listing_files(pages: DataFrame, origin: str = DEFAULT_ORIGIN) -> DataFrame:
    """Return one listing file row per page, up to and including each crawl's stop offset."""
    crawled_pages = apply_stop_rule(pages, origin).filter("page_start <= last_start")
    return with_file_columns(crawled_pages.select("crawl_id", "page_start", "cards"))


def with_file_columns(pages: DataFrame) -> DataFrame:
    """Replace ``cards`` with the page's ``file_name``, ``file_text`` and ``listings`` count."""
    lines = F.transform(
        "cards",
        lambda card: F.concat(
            format_line(*(card[name] for name in LISTING_COLUMNS)), F.lit("\n")
        ),
    )
    file_columns = {
        "file_name": F.expr(f"concat(page_start, '{LISTING_SUFFIX}')"),
        "file_text": F.array_join(lines, ""),
        "listings": F.size("cards").cast("bigint"),
    }
    return _deduplicate_cards(pages).withColumns(file_columns).drop("cards")


def _deduplicate_cards(pages: DataFrame) -> DataFrame:
    """Deduplicate ``cards`` by fingerprint, keeping the last card at the first one's position."""

    def build_run_boundary_sql(sign: str) -> str:
        adjacent_fingerprint_sql = f"get(runs, place {sign} 1).fingerprint"
        return f"filter(runs, (entry, place) -> NOT entry.fingerprint <=> {adjacent_fingerprint_sql})"

    keyed_cards_sql = (
        "transform(coalesce(cards, array()), card -> struct(card.fingerprint, card))"
    )
    deduplicated_sql = f"""
        zip_with({build_run_boundary_sql("-")}, {build_run_boundary_sql("+")},
            (head, tail) -> struct(head.card.item_no, tail.card))"""
    return (
        pages.withColumn("runs", F.expr(f"sort_array({keyed_cards_sql})"))
        .withColumn("cards", F.expr(f"sort_array({deduplicated_sql}).card"))
        .drop("runs")
    )


def write_listing_files(files: DataFrame, output_dir: str) -> None:
    """Write a materialized result of :func:`listing_files` to ``run-<crawl_id>/<file_name>``.

    If an earlier run wrote more pages for one of these crawls, the stale files are superseded.
    """
    is_rerun = Location(files.sparkSession, output_dir).exists()
    files = files.withColumn("subfolder", F.expr("concat('run-', crawl_id)"))
    write_text_files(
        files.withColumn("file_path", F.expr("subfolder || '/' || file_name")),
        output_dir,
    )
    if is_rerun:
        current_files = files.groupBy("subfolder").agg(
            F.collect_list("file_name").alias("current")
        )
        supersede_other_files(current_files, output_dir)
