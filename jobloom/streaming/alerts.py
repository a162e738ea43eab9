"""Streaming jobs that generate alerts. Each alert is written once and never retracted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobloom.functions.fingerprints import content_fingerprint
from jobloom.operators.dedup import last_per_key
from jobloom.operators.joins import anti_join, prefilter_by_keys
from jobloom.operators.records import deduplicate_listings
from jobloom.operators.running import with_running_aggregates
from jobloom.operators.substrings import join_on_substring
from jobloom.session import materialize
from jobloom.sources.batches import BatchTable
from jobloom.sources.topics import TopicSource
from jobloom.streaming.runner import Checkpoint, RunningJob, RunOptions, TopicJob

_MATCH_SCHEMA = (
    "search_id bigint, fingerprint string, msg_offset bigint, job_title string"
)
_SEEN_LISTING_SCHEMA = (
    "fingerprint string, msg_offset bigint, job_title string, job_location string"
)
_CHANGE_SCHEMA = (
    "fetch_id bigint, url string, fetched_at timestamp, old_posting_fingerprint string, "
    "new_posting_fingerprint string"
)
_VERSION_SCHEMA = "url string, fetched_at timestamp, fetch_id bigint, content string"


class SearchAlerts:
    """Emits one alert for each match between a saved search and a new listing."""

    def __init__(self, spark: SparkSession, path: str):
        self._alerts = BatchTable(spark, path, _MATCH_SCHEMA)

    def start(
        self,
        topic: TopicSource,
        known_jobs: DataFrame,
        searches: DataFrame,
        options: RunOptions,
    ) -> RunningJob:
        """Start matching each listing's first record, skipping fingerprints in ``known_jobs``."""
        checkpoint = Checkpoint(topic.spark, options.checkpoint, options.reset)
        if options.reset:
            self._alerts.clear()
        seen = checkpoint.memory("seen", _SEEN_LISTING_SCHEMA)

        def write_alerts(records: DataFrame, batch_name: str) -> None:
            known_keys = known_jobs.select("fingerprint").union(
                seen.read().select("fingerprint")
            )
            new = anti_join(deduplicate_listings(records), known_keys, ["fingerprint"])
            new = new.select("fingerprint", "msg_offset", "job_title", "job_location")
            self._alerts.append(
                match_searches(seen.append(new, batch_name), searches), batch_name
            )

        return TopicJob(topic, write_alerts, options, checkpoint)

    def read(self) -> DataFrame:
        return self._alerts.read()


def match_searches(listings: DataFrame, searches: DataFrame) -> DataFrame:
    """Join listings to searches where the title contains the term and the location the place."""
    titles = listings.withColumn("title", F.lower("job_title"))
    criteria = searches.selectExpr(
        "search_id", "lower(term) AS term", "lower(place) AS place"
    )
    return (
        join_on_substring(titles, "title", criteria, "term")
        .filter("place IS NULL OR contains(lower(job_location), place)")
        .select("search_id", "fingerprint", "msg_offset", "job_title")
    )


class PostingChanges:
    """Emits one alert per fetched page that differs from the latest known version of its URL."""

    def __init__(self, spark: SparkSession, path: str):
        self._alerts = BatchTable(spark, path, _CHANGE_SCHEMA)

    def start(self, attempts: DataFrame, options: RunOptions) -> RunningJob:
        """Consume a stream of fetch attempts. Batches must arrive in ascending ``fetch_id``."""
        checkpoint = Checkpoint(
            attempts.sparkSession, options.checkpoint, options.reset
        )
        if options.reset:
            self._alerts.clear()
        state = checkpoint.memory("versions", _VERSION_SCHEMA)

        def write_alerts(batch: DataFrame, batch_name: str) -> None:
            versions = materialize(batch)
            previous = _get_latest_versions(
                prefilter_by_keys(state.read(), versions, ["url"])
            )
            # Write alerts first: a retry would miss them if the state already included this batch.
            self._alerts.append(
                _detect_changes(versions.unionByName(previous)), batch_name
            )
            state.append(_get_latest_versions(versions), batch_name)

        pages = attempts.filter("html IS NOT NULL").select(
            "url",
            "fetched_at",
            "fetch_id",
            content_fingerprint("html").alias("content"),
        )
        return RunningJob(pages, write_alerts, options, checkpoint)

    def read(self) -> DataFrame:
        return self._alerts.read()


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    return last_per_key(versions, ["url"], ["fetched_at", "fetch_id"])


def _detect_changes(versions: DataFrame) -> DataFrame:
    """Return the fetches whose content differs from the then-current version of their URL.

    Stale attempts never replace a newer version, so the current version is a running maximum.
    """
    compared = with_running_aggregates(
        versions.distinct(),
        {"in_force": (F.max, F.struct("fetched_at", "fetch_id", "content"))},
        key=["url"],
        order=["fetch_id"],
    )
    changed = compared.filter(
        "fetched_at >= in_force.fetched_at AND content != in_force.content"
    )
    return changed.selectExpr(
        "fetch_id",
        "url",
        "fetched_at",
        "in_force.content AS old_posting_fingerprint",
        "content AS new_posting_fingerprint",
    )
