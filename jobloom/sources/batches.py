"""Outputs that are appended to or overwritten atomically, one batch at a time."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from jobloom.operators.dedup import last_per_key
from jobloom.sources.filesystem import Location, FolderSequence, unique_name
from jobloom.sources.tables import write_without_dictionary_encoding

_OVERWRITE_PREFIX = "all-"
_MAX_BATCHES = 32


class BatchTable:
    """A Parquet table with one partition folder per written batch.

    Appends are idempotent by batch name, so a micro-batch can be replayed safely. An overwrite
    supersedes earlier batches but retains their files, so active readers are unaffected.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._batches = FolderSequence(Location(spark, path), "batch")

    def batch_paths(self) -> list[str]:
        """Return the paths of the table's active batches, oldest first."""
        paths = []
        for name, folder in self._batches.entries().items():
            if name.startswith(_OVERWRITE_PREFIX):
                paths.clear()
            paths.append(f"{self.path}/{folder}")
        return paths

    def read(self) -> DataFrame:
        return self.read_batches(self.batch_paths())

    def read_batches(self, paths: Sequence[str]) -> DataFrame:
        if paths:
            return self.spark.read.schema(self.schema).parquet(*paths)
        # The always-false filter lets the optimizer prune joins and unions with the empty table.
        return self.spark.createDataFrame([], self.schema).filter("false")

    def read_latest(self, key_columns: Sequence[str]) -> DataFrame:
        """Return the latest row per key across batches. Keys must be unique within a batch."""
        paths = self.batch_paths()
        if len(paths) < 2:
            return self.read_batches(paths)
        reader = self.spark.read.schema(f"{self.schema}, batch string")
        df = reader.option("basePath", self.path).parquet(*paths)
        return last_per_key(df, key_columns, ["batch"]).drop("batch")

    def read_stream(self) -> DataFrame:
        """Stream all batches, including superseded ones."""
        return self.spark.readStream.schema(self.schema).parquet(f"{self.path}/batch=*")

    def append(self, df: DataFrame, name: str | None = None) -> DataFrame:
        """Append ``df`` unless batch ``name`` already exists, and return the stored batch."""
        return self.append_with(
            lambda folder: write_without_dictionary_encoding(df, folder.path), name
        )

    def append_with(
        self, write_fn: Callable[[Location], None], name: str | None = None
    ) -> DataFrame:
        """Like :meth:`append`, but call ``write_fn`` to write the batch's Parquet files."""
        folder = (
            self._batches.entries().get(name) or self._batches.add(write_fn, name).name
        )
        return self.read_batches([f"{self.path}/{folder}"])

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored batch."""
        return self.append(df, _OVERWRITE_PREFIX + unique_name())

    def consolidate(self) -> None:
        """Compact into one batch above ``_MAX_BATCHES``. Unsafe for tables that are read by key."""
        if len(self.batch_paths()) > _MAX_BATCHES:
            self.replace(self.read().hint("rebalance"))

    def clear(self) -> None:
        self._batches.add(Location.make_folder, _OVERWRITE_PREFIX + unique_name())


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the :class:`BatchTable` at ``path`` with ``df`` and return the stored batch."""
    return BatchTable(df.sparkSession, path, df.schema.toDDL()).replace(df)


class TextOutput:
    """Versioned text output, replaced on each run. The latest ``version=`` subfolder is current."""

    def __init__(self, spark: SparkSession, path: str):
        self._versions = FolderSequence(Location(spark, path), "version")

    def replace(self, lines: DataFrame) -> str:
        """Write a single string column without a header and return the new version's path."""
        return self._versions.add(lambda folder: lines.write.text(folder.path)).path

    def current_path(self) -> str | None:
        latest = self._versions.latest()
        return latest and latest.path
