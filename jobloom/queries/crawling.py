"""Queries over search result pages and crawls."""

from pyspark.sql import DataFrame, SparkSession

from jobloom.plans import crawler, crawls, scrape
from jobloom.queries.shared_sql import CARDS, CRAWL_STOP_RULE, SCRAPED_FILES
from jobloom.queries.workspace import Workspace
from jobloom.session import materialize
from jobloom.sources.tables import Tables

_CRAWLED_CARDS = f"""{CARDS},
crawled AS (SELECT * FROM stored_pages JOIN crawls USING (crawl_id) JOIN cards USING (page_id))"""


def _read_crawls_and_pages(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    tables = Tables(spark, data_dir)
    return tables.read("crawls"), tables.read("result_pages")


def search_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the result page URLs to crawl for each saved search."""
    return scrape.build_page_urls(Tables(spark, data_dir).read("searches"))


SEARCH_PAGE_URLS_SQL = """
WITH pages AS (
    SELECT search_id, unnest(range(0, 900, 10))::INT AS page_start,
        url_encode(term) || '&l=' || url_encode(coalesce(place, '')) AS words
    FROM searches)
SELECT search_id, page_start,
    'https://jobs.example/jobs?q='
    || replace(replace(replace(words, '%20', '+'), '%2A', '*'), '~', '%7E')
    || '&sort=date&filter=0&start=' || page_start AS url
FROM pages"""


def result_cards_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one listing per job card from the stored result pages."""
    return scrape.extract_distinct_cards(Tables(spark, data_dir).read("result_pages"))


RESULT_CARDS_EXTRACT_SQL = f"WITH {CARDS} SELECT * FROM cards"


def scrape_to_listing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one listing file per page until a crawl yields no new listings."""
    workspace = Workspace(spark, data_dir, "scrape")
    files = materialize(scrape.listing_files(workspace.tables.read("result_pages")))
    scrape.write_listing_files(files, workspace.path("listing_files"))
    return files


SCRAPE_TO_LISTING_FILES_SQL = f"WITH {SCRAPED_FILES} SELECT * FROM scraped_files"


def crawl_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each crawl against the stored site, then write and return its listing files.

    A crawl stops at the first page with no new listings.
    """
    workspace = Workspace(spark, data_dir, "crawl")
    searches, crawl_runs, site_pages = map(
        workspace.tables.read, ("searches", "crawls", "site_pages")
    )
    return crawler.crawl_stored_site(
        searches, crawl_runs, site_pages, workspace.path("listing_files")
    )


CRAWL_SEARCHES_SQL = f"""
WITH served AS (
    SELECT DISTINCT ON (crawl_id, page_start)
        crawl_id, page_start, wanted.url, started_at AS fetched_at, version_id, html
    FROM crawls JOIN ({SEARCH_PAGE_URLS_SQL}) wanted USING (search_id)
    LEFT JOIN site_pages site ON site.url = wanted.url AND live_from <= started_at
    ORDER BY live_from DESC, version_id DESC),
result_pages AS MATERIALIZED (SELECT row_number() OVER () AS page_id, * FROM served),
{SCRAPED_FILES}
SELECT crawl_id, page_start, url, version_id, walks.listings, unseen AS new_listings, file_text
FROM scraped_files JOIN walks USING (crawl_id, page_start)
JOIN result_pages USING (crawl_id, page_start)"""


def crawl_stop_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each crawl's stop offset, stop reason and number of missed listings."""
    return crawls.find_stop_points(Tables(spark, data_dir).read("result_pages"))


CRAWL_STOP_POINTS_SQL = f"""
WITH {CRAWL_STOP_RULE}
SELECT crawl_id, last_start,
    min(CASE WHEN page_id IS NULL THEN 'missing_page' WHEN walks.listings = 0 THEN 'no_cards'
        WHEN unseen = 0 THEN 'nothing_new' ELSE 'page_limit' END)
        FILTER (page_start = last_start) AS stop_reason,
    sum(if(page_start <= last_start, unseen, 0))::BIGINT AS listings,
    sum(if(page_start > last_start, unseen, 0))::BIGINT AS listings_missed
FROM walks GROUP BY ALL"""


def page_layout_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's pages and list items by extraction outcome."""
    return crawls.layout_health(Tables(spark, data_dir).read("result_pages"))


PAGE_LAYOUT_HEALTH_SQL = f"""
WITH {CARDS},
counted AS (
    SELECT *, page_id IN (SELECT doc FROM lists) AS has_list,
        (SELECT count(*) FROM list_items WHERE doc = p.page_id) AS n_items,
        (SELECT count(*) FROM card_tables WHERE doc = p.page_id) AS n_tables,
        (SELECT count(*) FROM cards c WHERE c.page_id = p.page_id) AS n_cards
    FROM stored_pages p)
SELECT make_timestamp(epoch_us(fetched_at))::DATE AS fetch_date, count(*) AS pages,
    count(*) FILTER (failed) AS failed_pages,
    count(*) FILTER (NOT failed AND NOT has_list) AS pages_without_list,
    count(*) FILTER (has_list AND n_cards = 0) AS pages_without_cards,
    sum(n_items)::BIGINT AS list_items, sum(n_items - n_tables)::BIGINT AS skipped_items,
    sum(n_tables - n_cards)::BIGINT AS incomplete_items, sum(n_cards)::BIGINT AS cards
FROM counted GROUP BY ALL"""


def crawl_refetch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing, failed or blocked result pages that need to be refetched."""
    return crawls.find_pages_to_refetch(*_read_crawls_and_pages(spark, data_dir))


CRAWL_REFETCH_LIST_SQL = f"""
WITH {CARDS},
depths AS (
    SELECT crawl_id, search_id, least(greatest(max(page_start), 0), 890) AS deepest
    FROM crawls LEFT JOIN stored_pages USING (crawl_id) GROUP BY ALL),
expected AS (SELECT *, unnest(generate_series(0, deepest, 10))::INT AS page_start FROM depths),
latest_loads AS (
    SELECT DISTINCT ON (crawl_id, page_start) *,
        count(*) OVER (PARTITION BY crawl_id, page_start) AS n
    FROM stored_pages ORDER BY fetched_at DESC, page_id DESC)
SELECT crawl_id, page_start, search_id,
    CASE WHEN page_id IS NULL THEN 'missing' WHEN failed THEN 'failed' ELSE 'no_list' END AS reason,
    coalesce(n, 0) AS loads
FROM expected LEFT JOIN latest_loads USING (crawl_id, page_start)
ANTI JOIN lists ON doc = page_id"""


def crawl_yield_by_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct and newly discovered listings per search and page depth."""
    return crawls.compute_yield_by_depth(*_read_crawls_and_pages(spark, data_dir))


CRAWL_YIELD_BY_DEPTH_SQL = f"""
WITH {_CRAWLED_CARDS},
discoveries AS (
    SELECT DISTINCT ON (fingerprint) fingerprint, page_id, true AS discovers
    FROM crawled ORDER BY fetched_at, page_id)
SELECT search_id, page_start, count(DISTINCT page_id) AS pages,
    count(DISTINCT fingerprint) AS listings,
    count(DISTINCT fingerprint) FILTER (discovers) AS discovered
FROM stored_pages JOIN crawls USING (crawl_id) LEFT JOIN cards USING (page_id)
LEFT JOIN discoveries USING (page_id, fingerprint) GROUP BY ALL"""


def crawl_to_crawl_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings added, kept and dropped between consecutive crawls of the same search."""
    return crawls.diff_consecutive_crawls(*_read_crawls_and_pages(spark, data_dir))


CRAWL_TO_CRAWL_CHANGES_SQL = f"""
WITH {_CRAWLED_CARDS},
found AS (SELECT crawl_id, list(DISTINCT fingerprint) AS listings FROM crawled GROUP BY ALL),
compared AS (
    SELECT crawl_id, search_id, lag(crawl_id) OVER history AS previous_crawl_id,
        coalesce(listings, []) AS present, coalesce(lag(listings) OVER history, []) AS past,
        len(list_intersect(present, past)) AS kept
    FROM crawls LEFT JOIN found USING (crawl_id)
    WINDOW history AS (PARTITION BY search_id ORDER BY started_at, crawl_id))
SELECT crawl_id, search_id, previous_crawl_id, len(present) - kept AS added, kept,
    len(past) - kept AS dropped
FROM compared"""


def search_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of saved searches that share listings, with their Jaccard similarity."""
    return crawls.compute_search_overlap(*_read_crawls_and_pages(spark, data_dir))


SEARCH_OVERLAP_SQL = f"""
WITH {_CRAWLED_CARDS},
found AS (
    SELECT *, count(*) OVER (PARTITION BY search_id) AS n
    FROM (SELECT DISTINCT search_id, fingerprint FROM crawled))
SELECT a.search_id AS search_a, b.search_id AS search_b, count(*) AS shared,
    count(*) / (a.n + b.n - count(*)) AS jaccard
FROM found a JOIN found b ON a.fingerprint = b.fingerprint AND a.search_id < b.search_id
GROUP BY a.search_id, b.search_id, a.n, b.n"""


def search_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a small set of searches that covers 90% of all listings."""
    return crawls.select_covering_searches(*_read_crawls_and_pages(spark, data_dir))
