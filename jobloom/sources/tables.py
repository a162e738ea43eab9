"""Plain Parquet files and folders, read with a fixed schema."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from jobloom import schemas


def read_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read the Parquet data at ``path`` using the schema registered for table ``name``."""
    return spark.read.schema(schemas.TABLES[name]).parquet(path)


def write_without_dictionary_encoding(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> None:
    """Append ``df`` to a Parquet folder with dictionary encoding disabled.

    Spark chooses broadcast joins based on file size. With dictionary encoding, a page repeated
    across a million rows could be estimated at only a few kilobytes.
    """
    options = {"parquet.enable.dictionary": "false", "compression": "snappy"}
    df.write.mode("append").options(**options).parquet(
        path, partitionBy=partition_by or None
    )


def stream_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Stream a Parquet folder or file. Uses a glob, which the file source requires for a file."""
    parent, slash, name = path.rstrip("/").rpartition("/")
    return spark.readStream.schema(schema).parquet(f"{parent}{slash}{{{name}}}")


@dataclass(frozen=True)
class Tables:
    """A folder with one ``<name>.parquet`` for each table in :data:`jobloom.schemas.TABLES`."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, name, self.path(name))

    def stream(self, name: str) -> DataFrame:
        return stream_parquet(self.spark, self.path(name), schemas.TABLES[name])
