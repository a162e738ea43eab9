"""Batch jobs and reports on the work topic, which holds fetch requests for job postings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobloom.functions.fingerprints import content_fingerprint
from jobloom.functions.times import utc_date, utc_hour
from jobloom.operators.dedup import last_per_key
from jobloom.operators.fetch import Fetcher, with_fetched_html
from jobloom.operators.joins import skew_join
from jobloom.operators.records import parse_work_items, to_work_messages
from jobloom.operators.running import with_running_aggregates
from jobloom.session import materialize
from jobloom.sources.topics import Topic


def compact_topic(records: DataFrame, target: Topic) -> DataFrame:
    """Recreate ``target`` with the latest record per key and report the ``superseded`` counts."""
    latest = (
        records.filter("msg_key IS NOT NULL")
        .groupBy("msg_key")
        .agg(
            F.expr(
                "max_by(struct(msg_offset, msg_time, msg_value), msg_offset) AS record"
            ),
            F.expr("count(*) - 1 AS superseded"),
        )
    )
    compacted = materialize(latest.select("msg_key", "record.*", "superseded"))
    target.recreate()
    target.forward(compacted)
    return compacted.selectExpr(
        "CAST(msg_key AS string) AS fingerprint",
        "CAST(msg_value AS string) AS url",
        "msg_offset",
        "msg_time",
        "superseded",
    )


def requeue_lost(jobs: DataFrame, topic: Topic) -> DataFrame:
    """Requeue pending jobs that have no request in the topic, and return the messages sent."""
    queued = parse_work_items(topic.read()).select("fingerprint", "url").distinct()
    unqueued = jobs.filter("posting IS NULL").join(
        queued, ["fingerprint", "url"], "left_anti"
    )
    messages = materialize(to_work_messages(unqueued))
    topic.send(messages)
    return messages


def fetch_records(records: DataFrame, fetcher: Fetcher) -> DataFrame:
    """Call ``fetcher`` once per record with a URL; an error marks only that record as failed.

    The result is materialized, so subsequent actions do not fetch again.
    """
    fetched = with_fetched_html(parse_work_items(records).drop("msg_time"), fetcher)
    outcome = "if(url IS NULL, 'skipped', if(html IS NULL, 'failed', 'fetched'))"
    return materialize(
        fetched.selectExpr(
            "msg_offset",
            "fingerprint",
            "url",
            f"{outcome} AS outcome",
            "html AS posting",
        ).withColumn("posting_fingerprint", content_fingerprint("posting"))
    )


def lookup_archived_pages(records: DataFrame, attempts: DataFrame) -> DataFrame:
    """Look up the fetch ID, size and hash of the latest archived page for each record's URL."""
    # Hash first to avoid shuffling the HTML.
    digests = attempts.filter("html IS NOT NULL").select(
        "url",
        "fetched_at",
        "fetch_id",
        F.expr("CAST(octet_length(html) AS bigint) AS page_bytes"),
        content_fingerprint("html").alias("posting_fingerprint"),
    )
    pages = last_per_key(digests, ["url"], ["fetched_at", "fetch_id"])
    return skew_join(
        parse_work_items(records), pages, "url", spread_by="msg_offset"
    ).select("msg_offset", "url", "fetch_id", "page_bytes", "posting_fingerprint")


def summarize_redundant_requests(records: DataFrame, jobs: DataFrame) -> DataFrame:
    """Count each day's needed and redundant fetch requests, with the latter split by reason."""
    valid_key = F.expr(
        "if(fingerprint != '' AND url != '', fingerprint, NULL) AS fingerprint"
    )
    daily_counts = (
        parse_work_items(records)
        .groupBy(valid_key, utc_date("msg_time").alias("msg_date"))
        .agg(F.expr("count(*) AS n"), F.expr("min(msg_offset) AS first_of_day"))
    )
    job_states = jobs.selectExpr("fingerprint", "posting IS NULL AS pending")
    # Pre-aggregation limits skew: even a hot key has only one row per day.
    enriched = daily_counts.join(job_states, "fingerprint", "left").withColumn(
        "first", F.min("first_of_day").over(Window.partitionBy("fingerprint"))
    )
    needed_count = "count_if(pending AND first_of_day = first)"
    return enriched.groupBy("msg_date").agg(
        F.expr("sum(n) AS records"),
        F.expr("sum(if(fingerprint IS NULL, n, 0)) AS unusable"),
        F.expr(
            "sum(if(fingerprint IS NOT NULL AND pending IS NULL, n, 0)) AS unknown_key"
        ),
        F.expr("sum(if(NOT pending, n, 0)) AS already_fetched"),
        F.expr(f"{needed_count} AS needed"),
        F.expr(f"sum(if(pending, n, 0)) - {needed_count} AS repeated"),
    )


def compute_fetch_latency(records: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return the first successful fetch at or after each request, and its latency.

    This is a forward as-of join, computed without generating request-fetch pairs.
    """
    requests = (
        parse_work_items(records)
        .filter("url IS NOT NULL")
        .select("url", "msg_time", "msg_offset")
    )
    responses = (
        attempts.filter("html IS NOT NULL")
        .groupBy("url", F.col("fetched_at").alias("msg_time"))
        .agg(F.expr("min(fetch_id) AS fetch_id"))
    )
    # Sort by time descending, with responses before requests that have the same timestamp.
    timeline = with_running_aggregates(
        requests.unionByName(responses, allowMissingColumns=True),
        {
            "answer": (
                F.min,
                F.expr("if(fetch_id IS NULL, NULL, struct(msg_time, fetch_id))"),
            )
        },
        key=["url"],
        order=[F.desc("msg_time"), F.desc_nulls_last("fetch_id"), "msg_offset"],
    )
    return timeline.filter("fetch_id IS NULL").selectExpr(
        "msg_offset",
        "answer.fetch_id AS fetch_id",
        "unix_micros(answer.msg_time) - unix_micros(msg_time) AS wait_us",
    )


def compute_hourly_backlog(records: DataFrame, attempts: DataFrame) -> DataFrame:
    """Count URLs per hour: first requested, first fetched since that request, and still pending."""
    requests = parse_work_items(records).filter("url IS NOT NULL")
    first_requests = requests.groupBy("url").agg(F.expr("min(msg_time) AS opened_at"))
    pages = attempts.filter("html IS NOT NULL").select("url", "fetched_at").distinct()
    first_fetches = (
        skew_join(pages, first_requests, "url", spread_by="fetched_at", how="inner")
        .filter("fetched_at >= opened_at")
        .groupBy("url")
        .agg(F.expr("min(fetched_at) AS closed_at"))
    )
    events = first_requests.selectExpr("opened_at AS instant", "true AS opens").union(
        first_fetches.selectExpr("closed_at", "false")
    )
    hourly_counts = events.groupBy(utc_hour("instant").alias("hour_start")).agg(
        F.expr("count_if(opens) AS opened"), F.expr("count_if(NOT opens) AS closed")
    )
    # An unpartitioned window is safe here: there is one row per hour regardless of input size.
    backlog = F.expr("sum(opened - closed)").over(Window.orderBy("hour_start"))
    return hourly_counts.withColumn("backlog", backlog)
