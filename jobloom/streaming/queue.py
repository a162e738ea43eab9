"""Queue job: publishes pending jobs from the jobs table to the work topic."""

from pyspark.sql import DataFrame

from jobloom.operators.joins import anti_join
from jobloom.operators.records import parse_work_items, to_work_messages
from jobloom.sources.jobs_table import JobsTable, TableNotFoundError
from jobloom.sources.topics import Topic
from jobloom.streaming.runner import Checkpoint, RunningJob, RunOptions


def start_queue(table: JobsTable, topic: Topic, options: RunOptions) -> RunningJob:
    """Publish each job that has no posting once, regardless of other changes to the table.

    The stream tolerates compactions and deletes, and raises if the table is dropped or replaced
    while it runs. A reset truncates the topic and republishes all pending jobs.
    """
    checkpoint = Checkpoint(table.spark, options.checkpoint, options.reset)
    if options.reset:
        topic.recreate()
    start_version = latest_version = table.version_names()[-1]

    def publish_batch(batch: DataFrame, batch_name: str) -> None:
        pending = table.still_pending(batch, since=start_version)
        topic.send(to_work_messages(_filter_unsent_jobs(pending, topic)), batch_name)

    def require_same_table() -> None:
        nonlocal latest_version
        versions = table.version_names()
        if latest_version not in versions:
            raise TableNotFoundError(
                f"the table at {table.path} can no longer be followed"
            )
        latest_version = versions[-1]

    added_jobs = table.read_stream()
    if not table.has_cleared_postings():
        added_jobs = added_jobs.filter("posting IS NULL")
    added_jobs = added_jobs.selectExpr(
        "fingerprint",
        "url",
        "posting IS NULL AS was_pending",
        "carried_over",
        "version",
    )
    return RunningJob(
        added_jobs, publish_batch, options, checkpoint, require_same_table
    )


def _filter_unsent_jobs(pending: DataFrame, topic: Topic) -> DataFrame:
    """Return the pending jobs that have not been published yet.

    Only rows rewritten by a compaction can appear twice, so only they require a topic scan.
    """
    carried_over = pending.filter("carried_over")
    sent = parse_work_items(topic.read())
    if sent.isEmpty() or carried_over.isEmpty():
        return pending
    unsent = anti_join(
        carried_over, sent.select("fingerprint").distinct(), ["fingerprint"]
    )
    return pending.filter("NOT carried_over").unionByName(unsent)
