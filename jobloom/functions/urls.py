"""Build and parse job board URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_ORIGIN = "https://jobs.example"

# Result pages hold ten listings each, and the board serves offsets up to 890.
PAGE_STEP = 10
LAST_PAGE_START = 890


def search_url(
    term: Column | str,
    location: Column | str,
    page_start: Column | str,
    origin: str = DEFAULT_ORIGIN,
) -> Column:
    """Build the URL for one page of search results, sorted newest first."""
    return F.format_string(
        "%s/jobs?q=%s&l=%s&sort=date&filter=0&start=%s",
        F.lit(origin),
        F.url_encode(term),
        F.url_encode(F.coalesce(location, F.lit(""))),
        page_start,
    )


def ad_key(url: Column | str) -> Column:
    """Extract the ``ad`` parameter (stable across title edits and tracking), or null if absent."""
    return F.nullif(F.regexp_extract(url, r"[?&]ad=([^&#]+)", 1), F.lit(""))


def host(url: Column | str) -> Column:
    """Extract the lowercased host and optional port, or an empty string for non-URL input."""
    return F.lower(F.regexp_extract(url, r"://([^/?#]*)", 1))
