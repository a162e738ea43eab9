"""Fetch job: consumes the work topic, fetches each URL's page and updates the jobs table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobloom.operators.dedup import last_per_key
from jobloom.operators.joins import skew_join, semi_join
from jobloom.operators.records import parse_work_items
from jobloom.session import materialize
from jobloom.sources.jobs_table import JobsTable
from jobloom.sources.pages import PageSource
from jobloom.sources.topics import TopicSource
from jobloom.streaming.runner import Checkpoint, RunningJob, RunOptions, TopicJob


def start_fetch(
    topic: TopicSource, table: JobsTable, page_source: PageSource, options: RunOptions
) -> RunningJob:
    """Update each requested job from its latest request that returned a page. Never inserts rows.

    Fetching is expensive, so this job never discards an existing checkpoint. Without one it starts
    at the earliest offset if ``options.reset`` is set, and otherwise at the end of the topic.
    """
    first_position = None if options.reset else topic.end_position
    checkpoint = Checkpoint(
        table.spark, options.checkpoint, first_position=first_position
    )

    def merge_batch(records: DataFrame, batch_name: str) -> None:
        requests = (
            parse_work_items(records)
            .filter("fingerprint IS NOT NULL AND url IS NOT NULL")
            .groupBy("fingerprint", "url")
            .agg(F.expr("max(msg_offset) AS msg_offset"))
        )
        matched = materialize(
            semi_join(requests, table.fingerprints(), ["fingerprint"])
        )
        pages = page_source(matched.select("url"), batch_name).selectExpr(
            "url", "html AS posting"
        )
        # Select each job's request using only the URLs, so page content is joined only once.
        fetched = skew_join(
            matched, pages.select("url"), "url", spread_by="fingerprint", how="inner"
        )
        latest_requests = materialize(
            last_per_key(fetched, ["fingerprint"], ["msg_offset"])
        )
        postings = skew_join(
            latest_requests, pages, "url", spread_by="fingerprint", how="inner"
        )
        table.update_postings(postings, batch_name, all_known=True)

    return TopicJob(topic, merge_batch, options, checkpoint)
