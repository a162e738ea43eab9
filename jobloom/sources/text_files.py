"""Distributed I/O for the folders of UTF-8 text files produced by the scraper.

Spark's writers generate their own file names, and its readers hold the entire file index on the
driver and skip names starting with "_" or ".". Tasks therefore list, read and write these files
through ``pyarrow.fs``. Executors need libhdfs for HDFS and their own object store credentials.
"""

import io
import posixpath
import re
import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from jobloom.operators.sizing import (
    BATCH_BYTES,
    limit_arrow_batch_size,
    repartition_if_small,
)
from jobloom.sources.filesystem import Location

LISTING_SUFFIX = ".csv"
SUPERSEDED_SUFFIX = ".superseded"
FILE_SCHEMA = "file_path string, file_bytes bigint"

# Hadoop paths cannot contain colons, and dot segments would allow path traversal.
_UNSAFE_PATH_PATTERN = re.compile(r"[%:\\]|(?<![^/])\.(?=\.?(?:/|$))")
_ROWS_PER_BATCH = 4096
_BYTES_PER_TASK = 64 << 20
_FILE_OPEN_COST_BYTES = 16 << 10


def list_listing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the relative ``file_path`` and ``file_bytes`` of every listing file under ``folder``.

    A single task lists the top level, then its subfolders are listed recursively in parallel.
    """
    if not Location(spark, folder).exists():
        raise FileNotFoundError(folder)

    def to_file_rows(root: str, entries: Iterable[FileInfo]) -> Iterator[tuple]:
        for entry in entries:
            path = entry.path.removeprefix(f"{root}/")
            if entry.type == FileType.Directory:
                yield path, None
            elif entry.is_file and path.endswith(LISTING_SUFFIX):
                yield path, entry.size

    def list_top_level(filesystem: FileSystem, root: str, _: int) -> Iterator[tuple]:
        return to_file_rows(root, filesystem.get_file_info(FileSelector(root)))

    def list_recursively(
        filesystem: FileSystem, root: str, path: str, size: int | None
    ) -> Iterable[tuple]:
        if size is not None:
            return [(path, size)]
        selector = FileSelector(f"{root}/{path}", recursive=True)
        return to_file_rows(root, filesystem.get_file_info(selector))

    entries = _flat_map_rows(
        spark.range(1, numPartitions=1), folder, list_top_level, FILE_SCHEMA
    )
    entries = entries.repartition(spark.sparkContext.defaultParallelism, "file_path")
    return _flat_map_rows(entries, folder, list_recursively, FILE_SCHEMA).where(
        "file_bytes IS NOT NULL"
    )


def read_lines(
    files: DataFrame, folder: str, order_by: Iterable = ("file_path",)
) -> DataFrame:
    """Read each line of the listed files into ``value``, without its line terminator.

    ``files`` must be a materialized table. Only the paths are sorted: partitions and their rows
    follow ``order_by``, then line order within each file.
    """

    def read_file(filesystem: FileSystem, root: str, path: str) -> Iterator[tuple]:
        stream = filesystem.open_input_stream(f"{root}/{path}", compression=None)
        with io.TextIOWrapper(stream, "utf-8-sig", errors="replace") as reader:
            yield from ((line.removesuffix("\n"),) for line in reader)

    cost_bytes = (
        files.selectExpr(f"sum(file_bytes + {_FILE_OPEN_COST_BYTES})").first()[0] or 0
    )
    num_tasks = max(
        files.sparkSession.sparkContext.defaultParallelism,
        cost_bytes // _BYTES_PER_TASK,
    )
    paths = (
        files.select("file_path")
        .repartitionByRange(num_tasks, *order_by)
        .sortWithinPartitions(*order_by)
    )
    return _flat_map_rows(paths, folder, read_file, "value string")


def write_text_files(files: DataFrame, folder: str) -> None:
    """Write each row's ``file_text`` to its relative ``file_path`` under ``folder``.

    Each file is written atomically and overwrites any existing one, so task retries are idempotent.
    Characters that are invalid in a path or allow traversal outside ``folder`` are percent-encoded.
    """

    def write_file(filesystem: FileSystem, root: str, path: str, text: str) -> tuple:
        path = f"{root}/" + _UNSAFE_PATH_PATTERN.sub(
            lambda match: f"%{ord(match[0]):02X}", path
        )
        parent = posixpath.dirname(path)
        filesystem.create_dir(parent)
        temp_path = f"{parent}/.{uuid.uuid4().hex}.tmp"
        # Readers strip one byte order mark (BOM), so text that starts with one needs an extra BOM.
        encoding = "utf-8-sig" if text.startswith("﻿") else "utf-8"
        with filesystem.open_output_stream(temp_path) as stream:
            stream.write(text.encode(encoding))
        filesystem.move(temp_path, path)
        return ()

    Location(files.sparkSession, folder).make_folder()
    _foreach_row(
        repartition_if_small(files.select("file_path", "file_text")), folder, write_file
    )


def supersede_other_files(subfolders: DataFrame, folder: str) -> None:
    """In each ``subfolder``, mark the listing files not named in ``current`` as superseded.

    This is a soft delete: files are renamed with ``SUPERSEDED_SUFFIX`` so that readers skip them.
    """

    def supersede(
        filesystem: FileSystem, root: str, subfolder: str, current_names: list[str]
    ) -> tuple:
        for entry in filesystem.get_file_info(FileSelector(f"{root}/{subfolder}")):
            if (
                entry.path.endswith(LISTING_SUFFIX)
                and entry.base_name not in current_names
            ):
                filesystem.move(entry.path, entry.path + SUPERSEDED_SUFFIX)
        return ()

    _foreach_row(subfolders.select("subfolder", "current"), folder, supersede)


def _foreach_row(df: DataFrame, folder: str, row_fn: Callable[..., tuple]) -> None:
    _flat_map_rows(df, folder, row_fn, "nothing int").write.format("noop").mode(
        "append"
    ).save()


def _flat_map_rows(
    df: DataFrame, folder: str, row_fn: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Call ``row_fn(filesystem, root, *row)`` for each row and flatten the results."""
    uri = re.sub(r"^s3[an]:", "s3:", Location(df.sparkSession, folder).uri())
    row_type = to_arrow_type(DataType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        filesystem, root = FileSystem.from_uri(uri)
        input_rows = (
            row for batch in batches for row in zip(*batch.to_pydict().values())
        )
        output_rows = (
            result for row in input_rows for result in row_fn(filesystem, root, *row)
        )
        for output_batch in _batch_rows(output_rows):
            yield pa.RecordBatch.from_struct_array(pa.array(output_batch, row_type))

    return limit_arrow_batch_size(df).mapInArrow(process_partition, schema)


def _batch_rows(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    """Batch rows by count and by the total length of their first field, which must be a string."""
    batch, num_chars = [], 0
    for row in rows:
        batch.append(row)
        num_chars += len(row[0])
        if len(batch) == _ROWS_PER_BATCH or num_chars >= BATCH_BYTES:
            yield batch
            batch, num_chars = [], 0
    if batch:
        yield batch
