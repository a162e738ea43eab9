"""Utilities for starting checkpointed streaming queries and waiting for them to finish."""

from __future__ import annotations

import logging
import re
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobloom.operators.offsets import OffsetRange, offset_ranges, partition_column
from jobloom.operators.sizing import has_known_size
from jobloom.session import scratch
from jobloom.sources.batches import BatchTable
from jobloom.sources.filesystem import Location, ManagedFolder, FolderSequence
from jobloom.sources.topics import StartOffsets, TopicSource

log = logging.getLogger(__name__)

_POLL_SECONDS = 0.1
_WATCH_SECONDS = 1.0


@dataclass(frozen=True)
class RunOptions:
    """Options for running a streaming job.

    Attributes:
        checkpoint: Folder in which the job stores its progress.
        reset: Discard that progress and read from the beginning.
        max_records: Maximum number of records read from a topic per batch.
        idle_seconds: Keep running until the source has been idle for this long. By default the job
            processes the data available at startup, and stops.
        after_batch: Called with each batch and its name once it is written, before its commit.
    """

    checkpoint: str
    reset: bool = False
    max_records: int | None = None
    idle_seconds: float | None = None
    after_batch: Callable[[DataFrame, str], None] | None = None


class Checkpoint:
    """A job's progress and state. A reset starts a new subfolder and leaves the old one unused.

    ``first_position`` is called once per subfolder for the starting offsets, exposed as ``start``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        reset: bool = False,
        first_position: Callable[[], StartOffsets] | None = None,
    ):
        def initialize_run(folder: Location) -> None:
            folder.make_folder()
            if first_position:
                (folder / "start.json").write_json({"start": first_position()})

        runs = FolderSequence(Location(spark, path), "run")
        self._folder = (None if reset else runs.latest()) or runs.add(initialize_run)
        self.path = self._folder.path
        self.memories: list[BatchTable] = []

    @property
    def start(self) -> StartOffsets | None:
        start_file = self._folder / "start.json"
        return start_file.read_json()["start"] if start_file.exists() else None

    def batch_name(self, batch_id: int) -> str:
        """Return a batch name that is stable across retries but changes after a reset."""
        return f"{self._folder.name.rpartition('-')[2]}-{batch_id}"

    def memory(self, name: str, schema: str) -> BatchTable:
        """Register a table for state kept across batches; it is compacted as batches accumulate."""
        self.memories.append(
            BatchTable(self._folder.spark, f"{self.path}/memory/{name}", schema)
        )
        return self.memories[-1]

    def ranges(
        self, batch_id: int, records: DataFrame, max_records: int
    ) -> Iterator[OffsetRange]:
        """Split records into offset ranges, writing a marker for each before it is processed.

        After a failure, the last marked range is replayed unchanged and earlier ranges are skipped.
        """
        marker_folder = self._folder / f"ranges/{batch_id}"
        start_index, resumed = 0, []
        for name in marker_folder.names()[-1:]:
            start_index, *bounds = map(int, name.rpartition("-")[0].split("_"))
            resumed = [OffsetRange(*bounds)]
            records = resumed[0].behind(records)
        previous_marker = None
        remaining = chain(resumed, offset_ranges(records, max_records))
        for index, chunk in enumerate(remaining, start_index):
            marker = ManagedFolder(
                marker_folder, "_".join([f"{index:015d}", *map(str, chunk)])
            )
            if previous_marker:
                previous_marker.remove()
            previous_marker = marker
            yield chunk


class RunningJob:
    """A running streaming query that passes each micro-batch and its name to ``write``.

    Temporary tables created by ``write`` are scoped to their batch. While the job is awaited,
    ``on_poll`` is called about once a second; it may feed the source, or raise to stop the job.
    """

    def __init__(
        self,
        stream_df: DataFrame,
        write: Callable[[DataFrame, str], None],
        options: RunOptions,
        checkpoint: Checkpoint | None = None,
        on_poll: Callable[[], None] | None = None,
    ):
        self._write = write
        self._options = options
        self._checkpoint = checkpoint or Checkpoint(
            stream_df.sparkSession, options.checkpoint, options.reset
        )
        self._watch = on_poll
        self._last_batch_end = self._last_watch = time.monotonic()
        writer = stream_df.writeStream.outputMode("update").foreachBatch(self._handle)
        if options.idle_seconds is None:
            writer = writer.trigger(availableNow=True)
        self.query = writer.option("checkpointLocation", self._checkpoint.path).start()

    def catch_up(self) -> None:
        """Block until all available data is written; a job with ``idle_seconds`` stays active."""
        self.watch(at_once=True)
        self.query.processAllAvailable()

    def watch(self, at_once: bool = False) -> None:
        if self._watch and (
            at_once or time.monotonic() - self._last_watch >= _WATCH_SECONDS
        ):
            with scratch():
                self._watch()
            self._last_watch = time.monotonic()

    def wait(self) -> None:
        """Block until the source is drained; raise if a batch fails."""
        wait_for_all(self)

    def is_idle(self) -> bool:
        """Return whether ``idle_seconds`` is set and the job has had no input for that long."""
        idle_timeout = self._options.idle_seconds
        return (
            idle_timeout is not None
            and self.query.lastProgress is not None
            and not self.query.status["isDataAvailable"]
            and time.monotonic() - self._last_batch_end >= idle_timeout
        )

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        self._write_batch(batch, self._checkpoint.batch_name(batch_id))

    def _write_batch(self, batch: DataFrame, name: str) -> None:
        # Cache a batch of unknown size so it is read once and joins get size statistics.
        should_cache = not has_known_size(batch)
        try:
            if should_cache:
                batch.persist().count()
            for state_table in self._checkpoint.memories:
                state_table.consolidate()
            with scratch():
                self._write(batch, name)
                if self._options.after_batch:
                    self._options.after_batch(batch, name)
        finally:
            if should_cache:
                batch.unpersist()
        self._last_batch_end = time.monotonic()
        log.info("wrote batch %s of %s", name, self._checkpoint.path)


class TopicJob(RunningJob):
    """A streaming job that limits batches to ``max_records`` for any topic implementation.

    A file source can only deliver whole files, so with a limit it is used just to find which
    records arrived in which file. These are split into offset ranges, and each range is read
    separately from the files that contain it. Batch size is thus independent of the file layout.
    """

    def __init__(
        self,
        topic: TopicSource,
        write: Callable[[DataFrame, str], None],
        options: RunOptions,
        checkpoint: Checkpoint | None = None,
    ):
        checkpoint = checkpoint or Checkpoint(
            topic.spark, options.checkpoint, options.reset
        )
        records = topic.read_stream(options.max_records, checkpoint.start)
        self._schema = records.schema
        self._cuts = options.max_records is not None and not topic.limits_batches
        if self._cuts:
            partition = partition_column(records).alias("msg_partition")
            records = records.select("msg_offset", partition, "_metadata.file_path")
        super().__init__(records, write, options, checkpoint)

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        if not self._cuts:
            return super()._handle(batch, batch_id)
        files = (
            batch.groupBy("file_path")
            .agg(F.min("msg_offset"), F.max("msg_offset"))
            .collect()
        )
        reader = batch.sparkSession.read.schema(self._schema)
        with scratch():
            for chunk in self._checkpoint.ranges(
                batch_id, batch, self._options.max_records
            ):
                paths = [
                    re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(uri))
                    for uri, min_offset, max_offset in files
                    if min_offset <= chunk.last_offset
                    and max_offset >= chunk.first_offset
                ]
                name = "_".join(
                    [self._checkpoint.batch_name(batch_id), *map(str, chunk[:2])]
                )
                self._write_batch(chunk.of(reader.parquet(*paths)), name)


def wait_for_all(*jobs: RunningJob) -> None:
    """Wait for concurrent jobs. The first failure stops the others and is raised."""
    try:
        while not all(
            [job.query.awaitTermination(_POLL_SECONDS) or job.is_idle() for job in jobs]
        ):
            for job in jobs:
                job.watch()
    finally:
        for job in jobs:
            job.query.stop()
