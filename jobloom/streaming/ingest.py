"""Ingest job: loads the listing topic into the jobs table."""

from pyspark.sql import DataFrame

from jobloom.operators.joins import anti_join
from jobloom.operators.records import deduplicate_listings_with_rejects
from jobloom.session import materialize
from jobloom.sources.batches import BatchTable
from jobloom.sources.jobs_table import JobsTable
from jobloom.sources.topics import TopicSource
from jobloom.streaming.runner import RunningJob, RunOptions, TopicJob

REJECT_SCHEMA = (
    "msg_offset bigint, msg_time timestamp, raw_value string, msg_partition int"
)

# A recreated topic reuses offsets, so the timestamp is part of the record key.
_RECORD_KEY = ["msg_partition", "msg_offset", "msg_time"]


def start_ingest(
    topic: TopicSource, table: JobsTable, rejects_path: str, options: RunOptions
) -> RunningJob:
    """Insert the first record of each listing not yet in the table; existing rows never change.

    Records without a valid listing line go to a table at ``rejects_path``. Writes are idempotent:
    batch retries and topic replays never duplicate a job or a reject. Each batch is parsed once.
    """
    rejects = BatchTable(topic.spark, rejects_path, REJECT_SCHEMA)

    def merge_batch(records: DataFrame, batch_name: str) -> None:
        parsed = materialize(deduplicate_listings_with_rejects(records))
        invalid = parsed.filter("fingerprint IS NULL").select(*_RECORD_KEY, "raw_value")
        # Rejects stored without a partition default to partition 0.
        existing_rejects = rejects.read().fillna({"msg_partition": 0})
        rejects.append(anti_join(invalid, existing_rejects, _RECORD_KEY), batch_name)
        rejects.consolidate()
        table.insert_new(parsed.filter("fingerprint IS NOT NULL"), batch_name)

    return TopicJob(topic, merge_batch, options)
