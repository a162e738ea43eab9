"""Kafka-backed topics. Requires Spark's ``spark-sql-kafka`` package on the classpath."""

import time
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Kafka's sentinel value for the log end offset.
LATEST_OFFSET = -1
# Spark tracks offsets in its checkpoint, so these consumer settings do not apply.
_IGNORED_SETTINGS = ("group.id", "auto.offset.reset", "enable.auto.commit")
_ADMIN_TIMEOUT_SECONDS = 60


def to_records(kafka_df: DataFrame) -> DataFrame:
    """Map the Kafka connector's columns to the column names shared by all topics."""
    return kafka_df.selectExpr(
        "offset AS msg_offset",
        "timestamp AS msg_time",
        "key AS msg_key",
        "value AS msg_value",
        "partition AS msg_partition",
    )


def partition_and_sort_by_key(
    messages: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Repartition by key and sort each partition, since Kafka only preserves order per producer."""
    partition_key = F.when(F.isnull("msg_key"), F.xxhash64(*order_by)).otherwise(
        F.xxhash64("msg_key")
    )
    return messages.repartition(partition_key).sortWithinPartitions(*order_by)


class KafkaTopic:
    """A Kafka topic. ``client`` holds client settings such as ``bootstrap.servers``.

    Offsets are ordered within a partition, and so per key. Delivery is at least once, which the
    merges into the jobs table absorb.
    """

    limits_batches = True

    def __init__(self, spark: SparkSession, name: str, config: Mapping[str, str]):
        self.spark = spark
        self.name = name
        self._client = {
            key: config[key] for key in config if key not in _IGNORED_SETTINGS
        }
        self._options = {f"kafka.{key}": value for key, value in self._client.items()}

    def read(self) -> DataFrame:
        reader = self.spark.read.format("kafka")
        return to_records(reader.options(subscribe=self.name, **self._options).load())

    def stream_options(
        self, max_records: int | None, start: int | None
    ) -> dict[str, str]:
        if start not in (None, LATEST_OFFSET):
            raise ValueError(
                "a Kafka stream starts at the earliest or at the latest offsets"
            )
        options = {
            **self._options,
            "subscribe": self.name,
            "startingOffsets": "earliest" if start is None else "latest",
        }
        if max_records is not None:
            options["maxOffsetsPerTrigger"] = str(max_records)
        return options

    def read_stream(
        self, max_records: int | None = None, start: int | None = None
    ) -> DataFrame:
        reader = self.spark.readStream.format("kafka")
        return to_records(
            reader.options(**self.stream_options(max_records, start)).load()
        )

    def end_position(self) -> int:
        return LATEST_OFFSET

    def send(
        self, messages: DataFrame, name: str | None = None, order_by: Sequence[str] = ()
    ) -> None:
        """Produce messages from all tasks in parallel; ``order_by`` only applies within a key."""
        if order_by:
            messages = partition_and_sort_by_key(messages, order_by)
        kafka_df = messages.selectExpr(
            "CAST(msg_key AS binary) AS key", "CAST(msg_value AS binary) AS value"
        )
        kafka_df.write.format("kafka").options(topic=self.name, **self._options).save()

    def forward(self, records: DataFrame, name: str | None = None) -> None:
        """Republish records to this topic with new offsets and timestamps."""
        self.send(records, name, order_by=["msg_offset"])

    def recreate(self) -> None:
        """Drop and recreate the topic, keeping its partition count. Requires ``confluent-kafka``."""
        try:
            from confluent_kafka.admin import AdminClient, NewTopic
        except ImportError as error:
            raise ImportError(
                "recreating a Kafka topic needs jobloom[kafka]"
            ) from error

        admin = AdminClient(self._client)

        def get_topic_metadata():
            return admin.list_topics(timeout=_ADMIN_TIMEOUT_SECONDS).topics.get(
                self.name
            )

        existing = get_topic_metadata()
        if existing:
            admin.delete_topics([self.name])[self.name].result()
            deadline = time.monotonic() + _ADMIN_TIMEOUT_SECONDS
            while get_topic_metadata():
                if time.monotonic() > deadline:
                    raise TimeoutError(f"topic {self.name} is still being deleted")
                time.sleep(1)
        # -1 uses the broker's default partition count.
        topic = NewTopic(self.name, len(existing.partitions) if existing else -1)
        admin.create_topics([topic])[self.name].result()
