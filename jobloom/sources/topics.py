"""Topics: ordered logs of binary key-value records that follow ``schemas.RECORD_SCHEMA``."""

import time
from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobloom import schemas
from jobloom.operators.offsets import end_positions, filter_from_positions
from jobloom.operators.running import with_running_aggregates
from jobloom.sources.batches import BatchTable
from jobloom.sources.filesystem import Location, FolderSequence
from jobloom.sources.tables import stream_parquet

DEFAULT_SEGMENT_RECORDS = 1_000_000

# A stream's starting position: a single offset, or one offset per partition.
StartOffsets = int | list[int]


class TopicSource(Protocol):
    """A readable topic."""

    spark: SparkSession
    # Whether the source enforces ``max_records``. For file streams, the consumer splits batches.
    limits_batches: bool

    def read(self) -> DataFrame:
        """Return all records currently in the topic."""

    def read_stream(
        self, max_records: int | None = None, start: StartOffsets | None = None
    ) -> DataFrame:
        """Stream records from ``start`` (default: earliest), with batches in offset order.

        Rows within a batch are unordered.
        """

    def end_position(self) -> StartOffsets:
        """Return the ``start`` position from which a consumer reads only new records."""


class Topic(TopicSource, Protocol):
    """A readable and writable topic."""

    def send(
        self, messages: DataFrame, name: str | None = None, order_by: Sequence[str] = ()
    ) -> None:
        """Append the ``msg_key`` and ``msg_value`` of each row; ``name`` identifies the batch."""

    def forward(self, records: DataFrame, name: str | None = None) -> None:
        """Append records from another topic in offset order."""

    def recreate(self) -> None:
        """Truncate the topic, creating it if it does not exist."""


class CapturedTopic:
    """A read-only Parquet snapshot of a topic."""

    limits_batches = False

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def read(self) -> DataFrame:
        return self.spark.read.schema(schemas.RECORD_SCHEMA).parquet(self.path)

    def read_stream(
        self, max_records: int | None = None, start: StartOffsets | None = None
    ) -> DataFrame:
        return _filter_from_offsets(
            stream_parquet(self.spark, self.path, schemas.RECORD_SCHEMA), start
        )

    def end_position(self) -> int:
        return end_positions(self.read()).get(0, 0)


class FileTopic:
    """A single-partition topic backed by Parquet files, for one writer and any number of readers.

    ``segment_records`` limits the number of records per file. It only affects writes.
    """

    limits_batches = False
    partitions = 1
    _schema = schemas.RECORD_SCHEMA

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        segment_records: int = DEFAULT_SEGMENT_RECORDS,
    ):
        if segment_records < 1:
            raise ValueError("segment_records must be at least 1")
        self.spark = spark
        self._segment_records = segment_records
        self._versions = FolderSequence(Location(spark, path), "version")

    def recreate(self) -> None:
        """Truncate the topic without resetting offsets, so saved consumer offsets stay valid."""
        first_offset = self.end_position() if self._versions.entries() else 0
        settings = {"partitions": self.partitions, "first_offset": first_offset}
        self._versions.add(lambda folder: (folder / "_topic.json").write_json(settings))

    def read(self) -> DataFrame:
        return self._log().read()

    def read_stream(
        self, max_records: int | None = None, start: StartOffsets | None = None
    ) -> DataFrame:
        return _filter_from_offsets(self._log().read_stream(), start)

    def end_position(self) -> StartOffsets:
        log = self._log()
        end_offsets = (
            end_positions(log.read_batches([path]))
            for path in reversed(log.batch_paths())
        )
        return next(
            (end[0] for end in end_offsets if end),
            _read_topic_settings(log)["first_offset"],
        )

    def send(
        self, messages: DataFrame, name: str | None = None, order_by: Sequence[str] = ()
    ) -> None:
        """Append messages with increasing offsets, which may have gaps. Idempotent by ``name``."""
        if order_by:
            messages = messages.orderBy(*order_by)
        offset_expr = (
            f"monotonically_increasing_id() + {self.end_position()} AS msg_offset"
        )
        self._append(messages.selectExpr(offset_expr, *_build_record_exprs()), name)

    def forward(self, records: DataFrame, name: str | None = None) -> None:
        """Append records, preserving timestamps and offsets. Offsets must exceed existing ones."""
        self._append(
            records.select(*schemas.RECORD_COLUMNS).orderBy("msg_offset"), name
        )

    def _log(self) -> BatchTable:
        if not self._versions.entries():
            self.recreate()
        log = BatchTable(self.spark, self._versions.latest().path, self._schema)
        if (
            actual_partitions := _read_topic_settings(log).get("partitions", 1)
        ) != self.partitions:
            raise ValueError(
                f"{log.path} has {actual_partitions} partitions, not {self.partitions}"
            )
        return log

    def _append(self, records: DataFrame, name: str | None) -> None:
        writer = records.write.option("maxRecordsPerFile", self._segment_records)
        self._log().append_with(lambda folder: writer.parquet(folder.path), name)


class PartitionedTopic(FileTopic):
    """A file-backed topic with a ``msg_partition`` column and per-partition offsets starting at 0.

    Records are partitioned by the first byte of the key's SHA-256 hash, which preserves per-key
    ordering. Null keys are treated as empty. The partition count is fixed at topic creation.
    """

    _schema = f"{schemas.RECORD_SCHEMA}, msg_partition int"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partitions: int,
        segment_records: int = DEFAULT_SEGMENT_RECORDS,
    ):
        if not 2 <= partitions <= 256:
            raise ValueError("a partitioned topic has from 2 to 256 partitions")
        super().__init__(spark, path, segment_records)
        self.partitions = partitions

    def end_position(self) -> list[int]:
        log = self._log()
        start_offsets = (
            _read_topic_settings(log)["first_offset"] or [0] * self.partitions
        )
        end_offsets = end_positions(log.read())
        return [
            end_offsets.get(partition, start)
            for partition, start in enumerate(start_offsets)
        ]

    def send(
        self, messages: DataFrame, name: str | None = None, order_by: Sequence[str] = ()
    ) -> None:
        first_byte = "conv(left(sha2(coalesce(binary(msg_key), X''), 256), 2), 16, 10)"
        partitioned = messages.selectExpr(
            *dict.fromkeys(["msg_key", "msg_value", *order_by]),
            f"int({first_byte}) % {self.partitions} AS msg_partition",
            "monotonically_increasing_id() AS arrival",
        )
        aggregates = {"earlier": (F.sum, F.lit(1))}
        order = [*order_by, "arrival"]
        numbered = with_running_aggregates(
            partitioned, aggregates, key=["msg_partition"], order=order
        )
        end_offsets_sql = ", ".join(f"{end}L" for end in self.end_position())
        offset_expr = f"array({end_offsets_sql})[msg_partition] + coalesce(earlier, 0) AS msg_offset"
        self._append(
            numbered.selectExpr(offset_expr, *_build_record_exprs(), "msg_partition"),
            name,
        )

    def forward(self, records: DataFrame, name: str | None = None) -> None:
        """Republish records to this topic with new offsets and timestamps."""
        self.send(records, name, order_by=["msg_offset"])


def _read_topic_settings(log: BatchTable) -> dict:
    return Location(log.spark, f"{log.path}/_topic.json").read_json()


def _build_record_exprs() -> tuple[str, ...]:
    return (
        f"timestamp_micros({time.time_ns() // 1000}) AS msg_time",
        "CAST(msg_key AS binary) AS msg_key",
        "CAST(msg_value AS binary) AS msg_value",
    )


def _filter_from_offsets(records: DataFrame, start: StartOffsets | None) -> DataFrame:
    if start is None:
        return records
    return filter_from_positions(
        records, dict(enumerate([start] if isinstance(start, int) else start))
    )
