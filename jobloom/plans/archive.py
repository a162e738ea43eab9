"""Reports on the archive of posting fetch attempts.

Attempts for a URL are ordered by ``fetched_at``, then ``fetch_id``. Rows with the same ``fetch_id``
are duplicates and are counted once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobloom.functions.fingerprints import content_fingerprint
from jobloom.functions.prettify import pretty_html
from jobloom.functions.times import DAY_US, utc_date
from jobloom.functions.urls import host
from jobloom.operators.chains import resolve_chain_ends
from jobloom.operators.dedup import last_per_key
from jobloom.operators.joins import skew_join
from jobloom.operators.running import with_range_slices, repartition_by_slice
from jobloom.operators.sizing import repartition_if_small
from jobloom.session import materialize

# HTTP status codes indicating that a page no longer exists.
GONE_STATUSES = (404, 410)

_ATTEMPT_ORDER = ("fetched_at", "fetch_id")


def build_version_history(attempts: DataFrame) -> DataFrame:
    """Collapse each URL's consecutive identical pages into versions with validity intervals."""
    return _versions(attempts).drop("last_fetched")


def _versions(attempts: DataFrame) -> DataFrame:
    """Find runs of identical content within each slice, then merge them at slice boundaries."""
    runs = materialize(_group_versions_within_slices(attempts))
    slice_window = "OVER (PARTITION BY url ORDER BY _slice)"
    boundaries = (
        runs.groupBy("url", "_slice")
        .agg(
            F.expr("count(*) AS runs"),
            F.expr("min(valid_from) AS opens"),
            F.expr("min_by(content, run_no) AS head"),
            F.expr("max_by(content, run_no) AS tail"),
        )
        .selectExpr("*", f"int(head <=> lag(tail) {slice_window}) AS continued")
        .selectExpr(
            "url",
            "_slice",
            f"sum(runs - continued) {slice_window} - runs AS versions_before",
            f"lead(opens) {slice_window} AS next_opens",
        )
    )
    return (
        runs.join(boundaries, ["url", "_slice"])
        .groupBy("url", F.expr("int(versions_before + run_no) AS version_no"))
        .agg(
            F.expr("min(content) AS posting_fingerprint"),
            F.expr("min(valid_from) AS valid_from"),
            F.expr("max_by(coalesce(valid_to, next_opens), _slice) AS valid_to"),
            F.expr("sum(fetches) AS fetches"),
            F.expr("max(last_fetched) AS last_fetched"),
        )
    )


def _group_versions_within_slices(attempts: DataFrame) -> DataFrame:
    content = content_fingerprint("html").alias("content")
    pages = (
        attempts.filter("html IS NOT NULL")
        .select("url", *_ATTEMPT_ORDER, content)
        .distinct()
    )
    attempt_window = (
        f"OVER (PARTITION BY _slice, url ORDER BY {', '.join(_ATTEMPT_ORDER)})"
    )
    return (
        repartition_by_slice(with_range_slices(pages, "url", *_ATTEMPT_ORDER))
        .selectExpr(
            "*",
            f"int(NOT content <=> lag(content) {attempt_window}) AS starts",
            f"lead(fetched_at) {attempt_window} AS next_fetched",
        )
        .selectExpr("*", f"sum(starts) {attempt_window} AS run_no")
        .groupBy("_slice", "url", "run_no", "content")
        .agg(
            F.expr("min(fetched_at) AS valid_from"),
            F.expr(
                "if(count(next_fetched) = count(*), max(next_fetched), NULL) AS valid_to"
            ),
            F.expr("max(fetched_at) AS last_fetched"),
            F.expr("count(*) AS fetches"),
        )
    )


def estimate_change_rates(attempts: DataFrame) -> DataFrame:
    """Estimate each posting's change rate and the probability that its last fetch is stale.

    Two consecutive fetches reveal at most one change, even if several occurred. The estimator of
    Cho and Garcia-Molina (ACM TOIT 2003) corrects for this bias. It needs pages fetched at two
    distinct times; URLs without them are kept, with null for both metrics.
    """
    days = f"(unix_micros(max(last_fetched)) - unix_micros(min(valid_from))) / {DAY_US} AS days"
    url_stats = (
        _versions(attempts)
        .groupBy("url")
        .agg(
            F.expr("sum(fetches) AS fetches"),
            F.expr("count(*) - 1 AS changes"),
            F.expr("max(last_fetched) AS last_fetched"),
            F.expr(days),
        )
    )
    latest_us = attempts.selectExpr("unix_micros(max(fetched_at))").scalar()
    with_age = url_stats.withColumn(
        "age", (latest_us - F.unix_micros("last_fetched")) / DAY_US
    )
    changes_per_interval = "ln((fetches - 0.5D) / (fetches - changes - 0.5D))"
    return with_age.selectExpr(
        "* EXCEPT (days, age)",
        f"try_divide({changes_per_interval} * (fetches - 1), days) AS changes_per_day",
        "1 - exp(-changes_per_day * age) AS stale_chance",
    )


def find_dead_urls(
    attempts: DataFrame, jobs: DataFrame, min_failures: int = 3
) -> DataFrame:
    """Find URLs whose latest attempts failed repeatedly or permanently, with pending job counts."""
    attempts = attempts.selectExpr(
        "url",
        "struct(fetched_at, fetch_id) AS attempt",
        "http_status",
        "html IS NULL AND redirect_url IS NULL AS failed",
    )
    last_successes = (
        attempts.filter("NOT failed")
        .groupBy("url")
        .agg(F.expr("max(attempt) AS recovery"))
    )
    dead_urls = (
        skew_join(
            attempts.filter("failed").distinct(),
            last_successes,
            "url",
            spread_by="attempt",
        )
        .filter("recovery IS NULL OR attempt > recovery")
        .groupBy("url")
        .agg(
            F.expr("count(*) AS failures"),
            F.expr("min(attempt.fetched_at) AS failing_since"),
            F.expr("max_by(http_status, attempt) AS last_status"),
        )
        .filter(f"failures >= {min_failures} OR last_status IN {GONE_STATUSES}")
    )
    pending = (
        jobs.filter("posting IS NULL")
        .groupBy("url")
        .agg(F.expr("count(*) AS pending_jobs"))
    )
    return dead_urls.join(pending, "url", "left").fillna(0, ["pending_jobs"])


def resolve_redirects(attempts: DataFrame) -> DataFrame:
    """Follow the latest attempts' redirects to get each URL's outcome, final URL and hop count."""
    metadata = attempts.selectExpr("* EXCEPT (html)", "html IS NOT NULL AS has_page")
    latest = last_per_key(metadata, ["url"], _ATTEMPT_ORDER)
    latest = materialize(
        latest.selectExpr(
            "url", "redirect_url", "if(has_page, 'page', 'failed') AS outcome"
        )
    )
    direct = latest.filter("redirect_url IS NULL")
    redirects = latest.filter("redirect_url IS NOT NULL")
    chain_ends = resolve_chain_ends(
        redirects.selectExpr("url AS source", "redirect_url AS target")
    )
    resolved = skew_join(
        chain_ends,
        direct.selectExpr("url AS end", "outcome"),
        "end",
        spread_by="source",
    )
    return direct.selectExpr("url", "outcome", "url AS final_url", "0 AS hops").union(
        resolved.selectExpr(
            "source",
            "if(end IS NULL, 'loop', coalesce(outcome, 'not_fetched'))",
            "end",
            "CAST(hops AS int)",
        )
    )


def prettify_pages(attempts: DataFrame) -> DataFrame:
    """Pretty-print each attempt's HTML and fingerprint the formatted result."""
    pages = (
        attempts.filter("html IS NOT NULL").select("fetch_id", "url", "html").distinct()
    )
    return (
        repartition_if_small(pages)
        .select("fetch_id", "url", pretty_html("html").alias("posting"))
        .withColumn("posting_fingerprint", content_fingerprint("posting"))
    )


def compute_load_time_quantiles(attempts: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Compute p50/p90/p99 load times per host and day, within ``1 / accuracy`` rank error."""
    timings = attempts.filter("elapsed_ms IS NOT NULL").select(
        "fetch_id",
        host("url").alias("host"),
        utc_date("fetched_at").alias("fetch_date"),
        "elapsed_ms",
    )
    return (
        timings.distinct()
        .groupBy("host", "fetch_date")
        .agg(
            F.expr("count(*) AS attempts"),
            F.expr(
                f"percentile_approx(elapsed_ms, array(0.5, 0.9, 0.99), {accuracy}) AS ms"
            ),
        )
        .selectExpr(
            "* EXCEPT (ms)", "ms[0] AS p50_ms", "ms[1] AS p90_ms", "ms[2] AS p99_ms"
        )
    )
