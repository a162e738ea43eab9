"""Helpers for the Spark session and the cluster's shared storage folder."""

import re
import tempfile
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from jobloom.sources.filesystem import Location, ManagedFolder, unique_name
from jobloom.sources.tables import write_without_dictionary_encoding

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scratch_folders: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "scratch_folders", default=None
)


def get_session(app_name: str = "jobloom") -> SparkSession:
    """Return the active session, or create one with the web UI disabled.

    Resources are configured through ``spark-submit``.
    """
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    return SparkSession.getActiveSession() or builder.getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*])?", sc.master):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return f"file:{_get_local_folder().name}"


@cache
def _get_local_folder() -> tempfile.TemporaryDirectory:
    """Return the local-mode fallback for the shared folder, which is removed on process exit."""
    return tempfile.TemporaryDirectory(prefix="jobloom-", ignore_cleanup_errors=True)


def new_workspace(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder for one run's tables, topics and checkpoints."""
    return f"{get_shared_folder(spark)}/jobloom/{prefix}-{unique_name()}"


def create_temp_folder(spark: SparkSession, lasting: bool = False) -> str:
    """Create a subfolder of the shared folder that is removed when the application ends.

    Inside a :func:`scratch` block it is removed when the block exits, unless ``lasting`` is set.
    """
    parent = Location(spark, f"{get_shared_folder(spark)}/jobloom")
    folder = ManagedFolder(parent, "temporary", temporary=True)
    if not lasting and (scoped_folders := _scratch_folders.get()) is not None:
        scoped_folders.append(folder)
    return folder.path


@contextmanager
def scratch() -> Iterator[None]:
    """On exit, remove the temporary tables that this thread created inside the block."""
    folders: list[ManagedFolder] = []
    token = _scratch_folders.set(folders)
    try:
        yield
    finally:
        _scratch_folders.reset(token)
        for folder in folders:
            folder.remove()


def materialize(df: DataFrame, lasting: bool = False) -> DataFrame:
    """Write ``df`` as Parquet to a folder from :func:`create_temp_folder` and read it back.

    The result is computed once and survives executor loss. Unlike a checkpoint it has accurate size
    statistics, so Spark still picks suitable join strategies in loops.
    """
    folder = create_temp_folder(df.sparkSession, lasting)
    write_without_dictionary_encoding(df, folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def create_report_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from the metrics collected during a job run."""
    struct_type = DataType.fromDDL(schema)
    batch = pa.RecordBatch.from_struct_array(
        pa.array(map(tuple, rows), to_arrow_type(struct_type))
    )
    return spark.createDataFrame(pa.Table.from_batches([batch]), struct_type)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. Streams started in the block keep the overrides."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
