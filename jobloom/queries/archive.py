"""Queries over the archive of posting fetch attempts."""

from pyspark.sql import DataFrame, SparkSession

from jobloom.plans import archive
from jobloom.queries.shared_sql import ATTEMPTS
from jobloom.queries.workspace import Workspace
from jobloom.sources.batches import overwrite_table
from jobloom.sources.tables import Tables
from jobloom.streaming.alerts import PostingChanges


def posting_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every version of each posting with its validity period (SCD Type 2)."""
    workspace = Workspace(spark, data_dir, "history")
    return overwrite_table(
        archive.build_version_history(workspace.tables.read("posting_pages")),
        workspace.path("versions"),
    )


POSTING_VERSION_HISTORY_SQL = f"""
WITH {ATTEMPTS},
marked AS (
    SELECT *, html IS DISTINCT FROM lag(html) OVER (PARTITION BY url ORDER BY fetched_at, fetch_id)
        AS starts
    FROM attempts WHERE html IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY url ORDER BY fetched_at, fetch_id) AS n
    FROM marked)
SELECT url, n::INT AS version_no, sha256(html) AS posting_fingerprint,
    min(fetched_at) AS valid_from, lead(valid_from) OVER (PARTITION BY url ORDER BY n) AS valid_to,
    count(*) AS fetches
FROM numbered GROUP BY url, n, html"""


def posting_change_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each posting's change rate and staleness probability to prioritize refetches."""
    return archive.estimate_change_rates(Tables(spark, data_dir).read("posting_pages"))


POSTING_CHANGE_RATES_SQL = f"""
WITH {ATTEMPTS},
compared AS (
    SELECT *, html <> lag(html) OVER (PARTITION BY url ORDER BY fetched_at, fetch_id) AS changed
    FROM attempts WHERE html IS NOT NULL),
observed AS (
    SELECT url, count(*) AS fetches, count(*) FILTER (changed) AS changes,
        max(fetched_at) AS last_fetched, count(changed) AS gaps,
        nullif(epoch_us(last_fetched) - epoch_us(min(fetched_at)), 0) / 864e8 / gaps AS gap_days,
        ((SELECT epoch_us(max(fetched_at)) FROM attempts) - epoch_us(last_fetched)) / 864e8 AS age
    FROM compared GROUP BY url)
SELECT url, fetches, changes, last_fetched,
    -ln((gaps - changes + 0.5) / (gaps + 0.5)) / gap_days AS changes_per_day,
    1 - exp(-changes_per_day * age) AS stale_chance
FROM observed"""


def stream_posting_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream fetch attempts and alert when a URL's content differs from its last known version."""
    workspace = Workspace(spark, data_dir, "posting-changes")
    changes = PostingChanges(spark, workspace.path("alerts"))
    changes.start(
        workspace.tables.stream("posting_pages"), workspace.options("changes")
    ).wait()
    return changes.read()


STREAM_POSTING_CHANGES_SQL = f"""
WITH {ATTEMPTS},
accepted AS (
    SELECT * FROM attempts WHERE html IS NOT NULL
    QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY url ORDER BY fetch_id))
SELECT fetch_id, url, fetched_at,
    lag(sha256(html)) OVER (PARTITION BY url ORDER BY fetch_id) AS old_posting_fingerprint,
    sha256(html) AS new_posting_fingerprint
FROM accepted QUALIFY old_posting_fingerprint <> new_posting_fingerprint"""


def dead_posting_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find URLs that return 404/410 or fail repeatedly, with the pending job count for each."""
    tables = Tables(spark, data_dir)
    return archive.find_dead_urls(tables.read("posting_pages"), tables.read("jobs"))


DEAD_POSTING_URLS_SQL = f"""
WITH {ATTEMPTS},
streaks AS (
    SELECT * FROM attempts
    QUALIFY bool_and(html IS NULL AND redirect_url IS NULL)
        OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC))
SELECT url, count(*) AS failures, min(fetched_at) AS failing_since,
    last(http_status ORDER BY fetched_at, fetch_id) AS last_status,
    (SELECT count(*) FROM jobs WHERE jobs.url = streaks.url AND posting IS NULL) AS pending_jobs
FROM streaks GROUP BY url HAVING failures >= 3 OR last_status IN (404, 410)"""


def redirect_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each URL to its final destination by following archived redirects."""
    return archive.resolve_redirects(Tables(spark, data_dir).read("posting_pages"))


REDIRECT_RESOLUTION_SQL = """
WITH RECURSIVE latest AS (
    SELECT DISTINCT ON (url) * FROM posting_pages ORDER BY fetched_at DESC, fetch_id DESC),
walks AS (
    SELECT [url] AS path FROM latest
    UNION ALL
    SELECT list_append(path, redirect_url) FROM walks JOIN latest ON url = path[-1]
    WHERE NOT list_contains(path, redirect_url)),
longest AS (SELECT arg_max(path, len(path)) AS path FROM walks GROUP BY walks.path[1])
SELECT path[1] AS url,
    CASE WHEN redirect_url IS NOT NULL THEN 'loop' WHEN html IS NOT NULL THEN 'page'
        WHEN fetch_id IS NOT NULL THEN 'failed' ELSE 'not_fetched' END AS outcome,
    if(outcome = 'loop', NULL, path[-1]) AS final_url,
    if(outcome = 'loop', NULL, len(path) - 1)::INT AS hops
FROM longest LEFT JOIN latest ON latest.url = path[-1]"""


def posting_html_prettify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pretty-print each fetched page and compute a formatting-insensitive hash."""
    return archive.prettify_pages(Tables(spark, data_dir).read("posting_pages"))


def approx_fetch_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate page load time quantiles per host and day."""
    return archive.compute_load_time_quantiles(
        Tables(spark, data_dir).read("posting_pages")
    )
