"""The jobs table: one row per listing, including its posting once fetched.

The table is merge-on-read, so merges never rewrite files. Each version has three Parquet folders::

    version=<n>/base       the version's initial snapshot
    version=<n>/inserts    subsequent listing inserts, one partition per merge
    version=<n>/updates    subsequent posting updates, one partition per merge

Reads join each listing with its latest update. One insert job and one update job can run
concurrently because they write to separate folders. Compaction and deletion create a new version.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobloom import schemas
from jobloom.functions.fingerprints import content_fingerprint
from jobloom.operators.joins import (
    anti_join,
    prefilter_by_keys,
    semi_join,
    split_by_keys,
)
from jobloom.sources.batches import BatchTable
from jobloom.sources.filesystem import Location, FolderSequence
from jobloom.sources.tables import stream_parquet

_METADATA_FILE = "_jobs_table.json"
_UPDATE_SCHEMA = "fingerprint string, posting string, posting_fingerprint string"


class TableNotFoundError(FileNotFoundError):
    """The table path does not exist."""


class NotATableError(OSError):
    """The path exists but does not contain a jobs table."""


class ConcurrentWriteError(RuntimeError):
    """The write conflicted with another job's changes and can be retried safely."""


class JobsTable:
    """An existing jobs table; see :meth:`create`, :meth:`adopt` and :meth:`open_or_create`."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        folder = Location(spark, path)
        if not folder.exists():
            raise TableNotFoundError(f"there is no jobs table at {path}")
        self._versions = FolderSequence(folder, "version")
        latest = self._versions.latest()
        if latest is None or not (latest / _METADATA_FILE).exists():
            raise NotATableError(f"{path} exists but holds no jobs table")

    @classmethod
    def create(
        cls, spark: SparkSession, path: str, jobs: DataFrame | None = None
    ) -> JobsTable:
        """Create the table at a new path, optionally with ``jobs`` (unique by fingerprint)."""
        return cls._create(spark, path, lambda version: _write_version(version, jobs))

    @classmethod
    def adopt(cls, spark: SparkSession, path: str, parquet_path: str) -> JobsTable:
        """Create a table that references existing Parquet files as its base, without copying them.

        The files are never modified and must remain available until the first compaction.
        """
        base = Location(spark, parquet_path)
        if not base.exists():
            raise FileNotFoundError(parquet_path)
        metadata = {"schema": schemas.JOB_SCHEMA, "base": base.absolute()}
        return cls._create(
            spark, path, lambda version: (version / _METADATA_FILE).write_json(metadata)
        )

    @classmethod
    def open_or_create(cls, spark: SparkSession, path: str) -> JobsTable:
        """Open the table, creating it if missing. Raise if ``path`` exists but is not a table."""
        try:
            return cls(spark, path)
        except TableNotFoundError:
            return cls.create(spark, path)

    @classmethod
    def _create(
        cls, spark: SparkSession, path: str, write_fn: Callable[[Location], None]
    ) -> JobsTable:
        folder = Location(spark, path)
        if folder.exists():
            raise FileExistsError(path)
        with folder.staged() as staging:
            FolderSequence(staging, "version").add(write_fn)
        return cls(spark, path)

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later merges."""
        return self._current().jobs()

    def fingerprints(self) -> DataFrame:
        return self._current().added_rows().select("fingerprint")

    def version_names(self) -> list[str]:
        """Return the stored version names, oldest first, or an empty list if the table is gone."""
        return list(self._versions.entries().values())

    def read_stream(self) -> DataFrame:
        """Stream each row once, as inserted, with its ``version``. Updates are not emitted.

        The stream continues across compactions and deletions, reading inserts into later versions.
        ``carried_over`` flags the base rows of the version the stream started on. Restarting the
        stream after a compaction emits those rows again.
        """
        version = self._current()
        base = stream_parquet(self.spark, version.base_path, schemas.JOB_SCHEMA)
        base = base.withColumns(
            {"carried_over": F.lit(True), "version": F.lit(version.name)}
        )
        inserts = (
            self.spark.readStream.schema(schemas.LISTING_SCHEMA)
            .parquet(f"{self.path}/version=*/inserts/batch=*")
            .withColumn(
                "version", F.expr("element_at(split(_metadata.file_path, '/'), -4)")
            )
            .filter(F.col("version") >= version.name)
            .withColumn("carried_over", F.lit(False))
        )
        return base.unionByName(inserts, allowMissingColumns=True)

    def has_cleared_postings(self) -> bool:
        """Return whether any update cleared a posting, which can make a row pending again."""
        return (
            not self._current()
            .updates.read()
            .filter("posting_fingerprint IS NULL")
            .isEmpty()
        )

    def still_pending(self, batch_df: DataFrame, since: str) -> DataFrame:
        """Filter streamed rows to those that currently have no posting.

        ``since`` is the version the stream started on. Each row must have its ``version`` and a
        ``was_pending`` flag indicating whether it was inserted without a posting.
        """
        version = self._current()
        if (
            version.name != since
            and not batch_df.filter(F.col("version") != version.name).isEmpty()
        ):
            return semi_join(
                batch_df, version.jobs().filter("posting IS NULL"), ["fingerprint"]
            )
        updates = version.updates.read_latest(["fingerprint"])
        updates = updates.selectExpr(
            "fingerprint", "posting_fingerprint IS NULL AS cleared"
        )
        updates = prefilter_by_keys(updates, batch_df, ["fingerprint"])
        return batch_df.join(updates, "fingerprint", "left").filter(
            "coalesce(cleared, was_pending)"
        )

    def insert_new(self, listings: DataFrame, batch_name: str | None = None) -> None:
        """Insert listings (unique by fingerprint) that are not yet in the table, with no posting.

        A null in any listing column fails the whole merge. Merges are idempotent by ``batch_name``.
        """
        version = self._current()
        initial_batches = version.inserts.batch_paths()

        def write_inserts(folder: Location) -> None:
            new_listings = anti_join(listings, version.added_rows(), ["fingerprint"])
            new_listings.selectExpr(*_REQUIRED_COLUMNS).write.parquet(folder.path)
            if version.inserts.batch_paths() != initial_batches:
                raise ConcurrentWriteError(f"another job inserted into {self.path}")

        version.inserts.append_with(write_inserts, batch_name)
        self._require_current(version)

    def update_postings(
        self,
        postings: DataFrame,
        batch_name: str | None = None,
        *,
        all_known: bool = False,
    ) -> None:
        """Update ``posting`` and its hash from one row per fingerprint; a null posting clears both.

        Rows with unknown fingerprints are dropped. Set ``all_known`` to skip that semi join when
        the fingerprints came from this table. Merges are idempotent by ``batch_name``.
        """
        version = self._current()
        if not all_known:
            postings = semi_join(postings, version.added_rows(), ["fingerprint"])
        updates = postings.select(
            "fingerprint",
            "posting",
            content_fingerprint("posting").alias("posting_fingerprint"),
        )
        version.updates.append(updates, batch_name)
        self._require_current(version)

    def delete(self, fingerprints: DataFrame) -> None:
        """Delete the jobs matching ``fingerprints`` by writing a new version without them."""
        self._rewrite(lambda jobs: jobs.join(fingerprints, "fingerprint", "left_anti"))

    def compact(self) -> None:
        """Compact the table into a new version, merging small files and dropping stale postings."""
        self._rewrite(lambda jobs: jobs.hint("rebalance", "fingerprint"))

    def _rewrite(self, transform: Callable[[DataFrame], DataFrame]) -> None:
        version = self._current()
        initial_batches = version.merges()

        def write_next_version(folder: Location) -> None:
            _write_version(folder, transform(version.jobs()))
            self._require_current(version)
            if version.merges() != initial_batches:
                raise ConcurrentWriteError(
                    f"stop the jobs that write to {self.path} first"
                )

        self._versions.add(write_next_version)

    def _current(self) -> _TableVersion:
        return _TableVersion(self._versions.latest())

    def _require_current(self, version: _TableVersion) -> None:
        if self._versions.latest().path != version.path:
            raise ConcurrentWriteError(f"{self.path} was rewritten during this write")


def normalize_job_columns(df: DataFrame) -> DataFrame:
    """Map external columns, such as ``JobTitle`` or ``Location``, to the seven job columns."""

    def normalize_name(column: str) -> str:
        return column.replace("_", "").lower().removeprefix("job")

    source_columns = {normalize_name(column): column for column in df.columns}
    column_map = {
        name: source_columns.get(normalize_name(name)) for name in schemas.JOB_COLUMNS
    }
    missing = [name for name, column in column_map.items() if column is None]
    if missing:
        raise ValueError(f"none of the columns {df.columns} stands for {missing}")
    return df.select(*column_map.values()).toDF(*column_map)


_REQUIRED_COLUMNS = [
    f"coalesce({name}, raise_error('{name} of a job must not be null')) AS {name}"
    for name in schemas.LISTING_COLUMNS
]


def _write_version(folder: Location, jobs: DataFrame | None) -> None:
    base = folder / "base"
    if jobs is None:
        base.make_folder()
    else:
        jobs.selectExpr(*_REQUIRED_COLUMNS, *schemas.POSTING_COLUMNS).write.parquet(
            base.path
        )
    (folder / _METADATA_FILE).write_json({"schema": schemas.JOB_SCHEMA})


class _TableVersion:
    def __init__(self, folder: Location):
        self.spark = folder.spark
        self.path = folder.path
        self.name = folder.name
        self.base_path = (
            (folder / _METADATA_FILE).read_json().get("base", f"{folder.path}/base")
        )
        self.inserts = BatchTable(
            self.spark, f"{folder.path}/inserts", schemas.LISTING_SCHEMA
        )
        self.updates = BatchTable(self.spark, f"{folder.path}/updates", _UPDATE_SCHEMA)

    def merges(self) -> list[str]:
        return self.inserts.batch_paths() + self.updates.batch_paths()

    def added_rows(self) -> DataFrame:
        base = self.spark.read.schema(schemas.JOB_SCHEMA).parquet(self.base_path)
        return base.unionByName(self.inserts.read(), allowMissingColumns=True)

    def jobs(self) -> DataFrame:
        inserted = self.added_rows()
        if not self.updates.batch_paths():
            return inserted
        updates = self.updates.read_latest(["fingerprint"]).selectExpr(
            "fingerprint", "struct(posting, posting_fingerprint) AS newest"
        )
        posting_exprs = [
            f"if(newest IS NULL, {name}, newest.{name}) AS {name}"
            for name in schemas.POSTING_COLUMNS
        ]
        candidates, unchanged = split_by_keys(
            inserted, self.updates.read(), ["fingerprint"]
        )
        joined = candidates.join(updates, "fingerprint", "left")
        return joined.selectExpr(*schemas.LISTING_COLUMNS, *posting_exprs).unionByName(
            unchanged
        )
