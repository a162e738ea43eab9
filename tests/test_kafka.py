"""Kafka topic tests that run without a broker: stream options, schema and admin operations."""

import sys
from types import SimpleNamespace
from unittest.mock import MagicMock

import pytest
from pyspark.sql import functions as F

from jobloom.plans.consumers import CommitLog, consume
from jobloom.sources import kafka
from jobloom.sources.kafka import KafkaTopic, partition_and_sort_by_key, to_records
from tests.support import (
    START,
    create_dataframe,
    make_kafka_record,
    collect_sorted_rows,
)

KAFKA_SOURCE_SCHEMA = (
    "key binary, value binary, partition int, offset bigint, timestamp timestamp"
)
CLIENT_CONFIG = {
    "bootstrap.servers": "broker:9092",
    "group.id": "readers",
    "auto.offset.reset": "earliest",
}


def test_stream_options(spark):
    topic = KafkaTopic(spark, "work", CLIENT_CONFIG)
    assert topic.stream_options(max_records=1, start=None) == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "work",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "1",
    }
    assert (
        topic.stream_options(None, topic.end_position())["startingOffsets"] == "latest"
    )


def test_to_records_converts_kafka_source_rows(spark):
    records_df = to_records(
        create_dataframe(spark, [(b"k", b"v", 2, 7, START)], KAFKA_SOURCE_SCHEMA)
    )
    assert records_df.dtypes == [
        *create_dataframe(spark, [], "work_topic").dtypes,
        ("msg_partition", "int"),
    ]
    assert collect_sorted_rows(records_df) == [(*make_kafka_record(7, "v", "k"), 2)]


def test_consumer_group_commits_offsets_per_partition(spark, tmp_path):
    commit_log = CommitLog(spark, f"{tmp_path}/commits")
    batches = []

    def run_consumer(
        end_offsets: list[int], fail_at_batch: int = -1, **options
    ) -> dict[int, int]:
        def process_batch(batch_df) -> None:
            if len(batches) == fail_at_batch:
                raise ConnectionError
            batches.append(collect_sorted_rows(batch_df, "msg_partition", "msg_offset"))

        batches.clear()
        rows = [
            (None, None, partition, offset, START)
            for partition, end in enumerate(end_offsets)
            for offset in range(end)
        ]
        records_df = to_records(create_dataframe(spark, rows, KAFKA_SOURCE_SCHEMA))
        return consume(
            records_df, "work", commit_log, "readers", process_batch, **options
        )

    assert run_consumer([5, 0]) == {0: 5}
    assert (run_consumer([5, 2]), batches) == ({0: 5, 1: 2}, [[(1, 0), (1, 1)]])
    with pytest.raises(ConnectionError):
        run_consumer([5, 2], fail_at_batch=1, max_records=1, reset=True)
    assert run_consumer([5, 2], max_records=4) == {0: 5, 1: 2}
    assert batches == [[(0, 1), (0, 2), (1, 0), (1, 1)], [(0, 3), (0, 4)]]


def test_messages_with_same_key_are_ordered_in_one_partition(spark, as_if_large):
    messages_df = spark.range(300, 0, -1).selectExpr(
        "id", "nullif(id % 5, 0) AS msg_key"
    )
    rows = (
        partition_and_sort_by_key(messages_df, ["id"])
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    for key in range(1, 5):
        assert [row.id for row in rows if row.msg_key == key] == list(
            range(key, 300, 5)
        )
        assert len({row.task for row in rows if row.msg_key == key}) == 1
    assert len({row.task for row in rows if row.msg_key is None}) > 1


@pytest.fixture
def admin(monkeypatch) -> MagicMock:
    client = MagicMock()
    module = SimpleNamespace(
        AdminClient=lambda config: client, NewTopic=lambda *args: args
    )
    monkeypatch.setitem(sys.modules, "confluent_kafka.admin", module)
    monkeypatch.setattr(kafka.time, "sleep", lambda seconds: None)
    return client


def test_recreate_waits_for_deletion_and_preserves_partition_count(spark, admin):
    metadata_with_topic = SimpleNamespace(
        topics={"work": SimpleNamespace(partitions=range(3))}
    )
    admin.list_topics.side_effect = [
        metadata_with_topic,
        metadata_with_topic,
        SimpleNamespace(topics={}),
    ]
    KafkaTopic(spark, "work", CLIENT_CONFIG).recreate()
    admin.delete_topics.assert_called_once_with(["work"])
    admin.create_topics.assert_called_once_with([("work", 3)])


def test_topic_creation_error_is_raised_without_retry(spark, admin):
    admin.list_topics.return_value.topics = {}
    admin.create_topics.return_value["work"].result.side_effect = PermissionError
    with pytest.raises(PermissionError):
        KafkaTopic(spark, "work", CLIENT_CONFIG).recreate()
    admin.delete_topics.assert_not_called()
