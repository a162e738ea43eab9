"""Point-in-time filtering of captures against URL lists, using only DataFrame functions.

A pattern is a host with an optional path. It also matches subdomains and subpaths, comparing whole
host labels and path segments. Scheme, user, port, query, fragment, host case, percent-encoding and
repeated slashes are normalized away in both patterns and URLs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobloom.llm.documents import join_by_size
from jobloom.operators.dedup import first_per_key
from jobloom.operators.running import with_running_aggregates
from jobloom.session import materialize

VERDICT_COLUMNS = ("blocked", "list_name", "pattern", "valid_from", "valid_to")

_ENTRY_KEY = ["list_name", "pattern"]
# In order of precedence for entries with the same pattern, list and timestamp.
_ACTIONS = ("block", "allow", "remove")
_URL_PATTERN = r"^\s*(?:(?:[A-Za-z][\w+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^:/?#\s]*)[^/?#]*([^?#]*)"
_EARLIEST, _LATEST = -(2**63), 2**63 - 1


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert a URL list changelog to list_name, pattern, action, valid_from and valid_to.

    ``entries`` has ``list_name``, ``pattern``, ``action`` (block, allow or remove),
    ``effective_at`` and ``expires_at``. An entry is valid from ``effective_at`` (inclusive) until it
    expires or the next entry for the same list and pattern supersedes it (exclusive). A null
    timestamp is unbounded, and a null list name becomes "". Entries with no host or an unknown
    action are dropped, as are duplicates. Ties on ``effective_at`` are broken by action (block, then
    allow, then remove) and then by latest expiry.
    """
    labels, segments = _split_url(F.col("pattern"))
    changes = entries.filter(F.size(labels) > 0).select(
        F.coalesce(F.col("list_name").cast("string"), F.lit("")).alias("list_name"),
        F.concat_ws("/", F.concat_ws(".", labels), segments).alias("pattern"),
        F.lower("action").alias("action"),
        F.col("effective_at").cast("timestamp").alias("valid_from"),
        F.col("expires_at").cast("timestamp"),
    )
    action_precedence = F.array_position(F.lit(list(_ACTIONS)), F.col("action"))
    changes = first_per_key(
        changes.filter(F.col("action").isin(*_ACTIONS)),
        [*_ENTRY_KEY, "valid_from"],
        [action_precedence, F.desc_nulls_first("expires_at")],
    )
    next_change = {"replaced_at": (F.min, F.col("valid_from"))}
    return (
        with_running_aggregates(
            materialize(changes),
            next_change,
            key=_ENTRY_KEY,
            order=[F.desc("valid_from")],
        )
        .selectExpr(
            *_ENTRY_KEY,
            "action",
            "valid_from",
            "least(replaced_at, expires_at) AS valid_to",
        )
        .filter("action != 'remove' AND coalesce(valid_from < valid_to, true)")
    )


def classify_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add or replace ``VERDICT_COLUMNS`` based on each capture's ``url`` and ``fetched_at``.

    Among the matching entries valid at fetch time, the longest host takes precedence, then the
    longest path. Ties across lists prefer block over allow, then the first list name in sort order.
    A capture with no matching entry or no URL is not blocked, and its other verdict columns are
    null. A capture with no timestamp is matched against open-ended entries only. The row count is
    preserved.
    """
    intervals = materialize(build_validity_intervals(entries))
    fetch_time = F.coalesce(
        F.unix_micros(F.col("fetched_at").cast("timestamp")), F.lit(_LATEST)
    )
    capture_key = F.struct(
        F.unhex(F.sha2(F.col("url").cast("string"), 256)), fetch_time
    ).alias("capture")
    candidates = captures.select(capture_key, fetch_time.alias("time"), "url")
    candidates = candidates.select("capture", "time", _covering_patterns(intervals))
    lists_by_pattern = intervals.groupBy("pattern").agg(
        F.collect_set("list_name").alias("lists")
    )
    matches = join_by_size(
        candidates, materialize(lists_by_pattern), "pattern", "inner"
    )
    matches = matches.select(
        "capture", "time", "pattern", F.explode("lists").alias("list_name")
    )

    host = F.substring_index("pattern", "/", 1)
    best_matches = first_per_key(
        _as_of_join(materialize(matches.distinct()), intervals),
        ["capture"],
        [
            F.length(host).desc(),
            F.length("pattern").desc(),
            F.desc("blocked"),
            "list_name",
        ],
    )
    keyed = captures.drop(*VERDICT_COLUMNS).select(
        capture_key, F.struct("*").alias("row")
    )
    classified = join_by_size(keyed, materialize(best_matches), "capture").fillna(
        {"blocked": False}
    )
    return classified.select("row.*", *VERDICT_COLUMNS)


def _as_of_join(matches: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each match to the interval valid at fetch time, using a union and a forward fill.

    The cost is linear in the number of captures and intervals per entry, and partitions stay
    balanced even when captures are skewed toward one host.
    """
    interval_starts = intervals.select(
        *_ENTRY_KEY,
        F.coalesce(F.unix_micros("valid_from"), F.lit(_EARLIEST)).alias("time"),
        F.struct("valid_from", "valid_to", "action").alias("period"),
    )
    timeline = interval_starts.unionByName(matches, allowMissingColumns=True)
    # Interval starts have a null capture, so they sort before captures with the same timestamp.
    latest_period = {"latest": (F.max, F.col("period"))}
    return (
        with_running_aggregates(
            timeline, latest_period, key=_ENTRY_KEY, order=["time", "capture"]
        )
        .filter("capture IS NOT NULL AND latest IS NOT NULL")
        .filter("coalesce(time < unix_micros(latest.valid_to), true)")
        .selectExpr(
            "capture", *_ENTRY_KEY, "latest.action = 'block' AS blocked", "latest.*"
        )
        .drop("action")
    )


def _covering_patterns(intervals: DataFrame) -> Column:
    """Explode ``url`` into every ``pattern`` that matches it, up to the maximum depth in any list."""
    depth_aggs = (F.max(F.size(part)) for part in _split_url(F.col("pattern")))
    max_labels, max_segments = (
        depth or 0 for depth in intervals.select(*depth_aggs).first()
    )

    def build_url_patterns(url_parts: Column) -> Column:
        labels = url_parts["labels"]
        segments = url_parts["segments"]
        host_lengths = F.sequence(F.lit(0), F.least(F.size(labels), F.lit(max_labels)))
        path_depths = F.sequence(
            F.lit(0), F.least(F.size(segments), F.lit(max_segments))
        )

        def build_host_patterns(host_length: Column) -> Column:
            host = F.concat_ws(
                ".", F.slice(labels, F.size(labels) - host_length + 1, host_length)
            )
            return F.transform(
                path_depths, lambda n: F.concat_ws("/", host, F.slice(segments, 1, n))
            )

        return F.flatten(
            F.transform(F.array_remove(host_lengths, 0), build_host_patterns)
        )

    labels, segments = _split_url(F.col("url"))
    # Pass the parsed URL as a lambda argument so that it is only parsed once.
    parsed_url = F.array(F.struct(labels.alias("labels"), segments.alias("segments")))
    return F.explode(F.flatten(F.transform(parsed_url, build_url_patterns))).alias(
        "pattern"
    )


def _split_url(url: Column) -> tuple[Column, Column]:
    """Split a URL into host labels and path segments."""
    url = F.coalesce(F.trim(url.cast("string")), F.lit(""))
    host, path = (F.regexp_extract(url, _URL_PATTERN, group) for group in (1, 2))
    decoded_path = F.coalesce(
        F.try_url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))), path
    )
    labels = F.array_remove(F.array_remove(F.split(F.lower(host), r"\."), ""), "*")
    return labels, F.array_remove(F.split(decoded_path, "/"), "")
