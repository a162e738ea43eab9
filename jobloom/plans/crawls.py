"""Crawl reports: stop points, failures, and listing yield by search and page depth."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobloom.functions.cards import parse_result_list
from jobloom.functions.times import utc_date
from jobloom.functions.urls import LAST_PAGE_START, PAGE_STEP
from jobloom.operators.joins import skew_join
from jobloom.operators.running import with_running_aggregates
from jobloom.operators.sets import co_occurrence, greedy_cover, weighted_sets
from jobloom.operators.sizing import limit_arrow_batch_size, repartition_if_small
from jobloom.plans.scrape import apply_stop_rule, with_cards


def find_stop_points(pages: DataFrame) -> DataFrame:
    """Return each crawl's stop offset and reason, with listing counts up to and after the stop."""
    reason = """
        CASE WHEN page_start != last_start THEN NULL
             WHEN cards IS NULL THEN 'missing_page'
             WHEN size(cards) = 0 THEN 'no_cards'
             WHEN unseen = 0 THEN 'nothing_new'
             ELSE 'page_limit' END"""
    return (
        apply_stop_rule(pages)
        .groupBy("crawl_id", "last_start")
        .agg(
            F.expr(f"max({reason}) AS stop_reason"),
            F.expr("sum(if(page_start <= last_start, unseen, 0)) AS listings"),
            F.expr("sum(if(page_start > last_start, unseen, 0)) AS listings_missed"),
        )
    )


def _summarize_pages(pages: DataFrame) -> DataFrame:
    """Return one summary row per ``page_id``; counts are null if the page has no result list."""
    return (
        limit_arrow_batch_size(repartition_if_small(pages))
        .withColumn("list", parse_result_list("html"))
        .selectExpr(
            "page_id",
            "crawl_id",
            "page_start",
            "fetched_at",
            "html IS NULL AS failed",
            "list.items AS items",
            "list.skipped AS skipped",
            "array_size(list.cards) AS cards",
        )
        .distinct()
    )


def layout_health(pages: DataFrame) -> DataFrame:
    """Count daily pages and list items by extraction outcome, to detect blocking and redesigns."""
    return (
        _summarize_pages(pages)
        .groupBy(utc_date("fetched_at").alias("fetch_date"))
        .agg(
            F.expr("count(*) AS pages"),
            F.expr("count_if(failed) AS failed_pages"),
            F.expr("count_if(NOT failed AND items IS NULL) AS pages_without_list"),
            F.expr("count_if(cards = 0) AS pages_without_cards"),
            F.expr("coalesce(sum(items), 0) AS list_items"),
            F.expr("coalesce(sum(skipped), 0) AS skipped_items"),
            F.expr("coalesce(sum(items - skipped - cards), 0) AS incomplete_items"),
            F.expr("coalesce(sum(cards), 0) AS cards"),
        )
    )


def find_pages_to_refetch(crawls: DataFrame, pages: DataFrame) -> DataFrame:
    """Find offsets, up to each crawl's maximum, whose latest fetch is missing, failed or blocked."""
    failure_reason = (
        "CASE WHEN failed THEN 'failed' WHEN items IS NULL THEN 'no_list' END"
    )
    fetched = (
        _summarize_pages(pages)
        .groupBy("crawl_id", "page_start")
        .agg(
            F.expr(f"max_by({failure_reason}, struct(fetched_at, page_id)) AS problem"),
            F.expr("count(*) AS loads"),
        )
    )
    depths = pages.groupBy("crawl_id").agg(F.expr("max(page_start) AS deepest"))
    last_expected = f"least(greatest(deepest, 0), {LAST_PAGE_START})"
    expected = crawls.join(depths, "crawl_id", "left").selectExpr(
        "crawl_id",
        "search_id",
        f"explode(sequence(0, {last_expected}, {PAGE_STEP})) AS page_start",
    )
    statuses = expected.join(fetched, ["crawl_id", "page_start"], "left").selectExpr(
        "crawl_id",
        "page_start",
        "search_id",
        "if(loads IS NULL, 'missing', problem) AS reason",
        "coalesce(loads, 0) AS loads",
    )
    return statuses.filter("reason IS NOT NULL")


def _join_crawl_pages(crawls: DataFrame, pages: DataFrame) -> DataFrame:
    """Extract each page's card ``fingerprints`` and inner-join the pages to their crawls."""
    parsed = with_cards(pages).selectExpr(
        "* EXCEPT (cards)", "cards.fingerprint AS fingerprints"
    )
    return skew_join(parsed, crawls, "crawl_id", spread_by="page_id", how="inner")


def compute_yield_by_depth(crawls: DataFrame, pages: DataFrame) -> DataFrame:
    """Count pages, distinct listings and first-seen listings per search and page offset."""
    group_cols = ["search_id", "page_start"]
    listings = (
        _join_crawl_pages(crawls, pages)
        .withColumn("fingerprint", F.explode(F.array_distinct("fingerprints")))
        .groupBy(*group_cols, "fingerprint")
        .agg(F.expr("min(struct(fetched_at, page_id)) AS first_page"))
    )
    # A fingerprint now has at most one row per search and offset.
    listing_counts = (
        listings.withColumn(
            "discovery", F.min("first_page").over(Window.partitionBy("fingerprint"))
        )
        .groupBy(*group_cols)
        .agg(
            F.expr("count(*) AS listings"),
            F.expr("count_if(first_page = discovery) AS discovered"),
        )
    )
    page_ids = pages.select("page_id", "crawl_id", "page_start").distinct()
    crawl_pages = skew_join(
        page_ids, crawls, "crawl_id", spread_by="page_id", how="inner"
    )
    page_counts = crawl_pages.groupBy(*group_cols).agg(F.expr("count(*) AS pages"))
    return page_counts.join(listing_counts, group_cols, "left").fillna(
        0, ["listings", "discovered"]
    )


def diff_consecutive_crawls(crawls: DataFrame, pages: DataFrame) -> DataFrame:
    """Count the listings each crawl added, kept and dropped since its search's previous crawl."""
    history = with_running_aggregates(
        crawls,
        {"previous": (F.max, F.struct("started_at", "crawl_id"))},
        key=["search_id"],
        order=["started_at", "crawl_id"],
    ).selectExpr("crawl_id", "search_id", "previous.crawl_id AS previous_crawl_id")
    # Each crawl's listings are used in its own diff and as the baseline for the next crawl's diff.
    diff_targets = (
        history.selectExpr(
            "crawl_id AS judged", "array(crawl_id, previous_crawl_id) AS compared"
        )
        .selectExpr("judged", "explode(array_compact(compared)) AS crawl_id")
        .groupBy("crawl_id")
        .agg(F.expr("collect_list(judged) AS judged_crawls"))
    )
    presence = (
        _join_crawl_pages(diff_targets, pages)
        .withColumn("fingerprint", F.explode(F.array_distinct("fingerprints")))
        .withColumn("judged", F.explode("judged_crawls"))
        .groupBy("judged", "fingerprint")
        .agg(
            F.expr("any(judged = crawl_id) AS now"),
            F.expr("any(judged != crawl_id) AS before"),
        )
    )
    changes = presence.groupBy(F.col("judged").alias("crawl_id")).agg(
        F.expr("count_if(NOT before) AS added"),
        F.expr("count_if(now AND before) AS kept"),
        F.expr("count_if(NOT now) AS dropped"),
    )
    return history.join(changes, "crawl_id", "left").fillna(
        0, ["added", "kept", "dropped"]
    )


def _count_listings_by_search_set(crawls: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the distinct sets of searches that find a listing, weighted by listing count."""
    searches_by_listing = (
        _join_crawl_pages(crawls, pages)
        .selectExpr("search_id", "explode(array_distinct(fingerprints)) AS fingerprint")
        .groupBy("fingerprint")
        .agg(F.expr("collect_set(search_id) AS searches"))
    )
    return weighted_sets(searches_by_listing, "searches")


def compute_search_overlap(crawls: DataFrame, pages: DataFrame) -> DataFrame:
    """Compute the Jaccard similarity for each pair of searches with listings in common."""
    return co_occurrence(_count_listings_by_search_set(crawls, pages)).selectExpr(
        "a AS search_a",
        "b AS search_b",
        "together AS shared",
        "together / (weight_a + weight_b - together) AS jaccard",
    )


def select_covering_searches(
    crawls: DataFrame, pages: DataFrame, percent: int = 90
) -> DataFrame:
    """Greedily select a small set of searches that covers ``percent`` of all listings."""
    picks = greedy_cover(_count_listings_by_search_set(crawls, pages), percent)
    return picks.withColumnRenamed("member", "search_id")
