"""Path utilities and atomic writes for Hadoop-compatible file systems."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession


def unique_name() -> str:
    """Generate a random name to avoid collisions between runs."""
    return uuid.uuid4().hex[:12]


class Location:
    """A file or folder accessed through the Hadoop FileSystem API with Spark's configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.name = self.path.rpartition("/")[2]
        self._path = self._hadoop("fs.Path")(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def absolute(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path).toString()

    def uri(self) -> str:
        """Return the fully qualified path as a percent-encoded URI."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def names(self) -> list[str]:
        """Return the folder's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        # Concatenate in the JVM: one Py4J call per entry takes seconds for thousands of entries.
        paths = self._hadoop("fs.FileUtil").stat2Paths(self._fs.listStatus(self._path))
        joined = (
            getattr(self.spark._jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\0")
        )
        return sorted(path.rpartition("/")[2] for path in joined.split("\0") if path)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def read_json(self) -> dict:
        stream = self._fs.open(self._path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, content: dict) -> None:
        stream = self._fs.create(self._path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()

    @contextmanager
    def staged(self) -> Iterator[Location]:
        """Yield a hidden staging path and rename it to this path only if the block succeeds."""
        parent = self._fs.makeQualified(self._path).getParent().toString()
        staging = Location(self.spark, f"{parent}/_staging-{unique_name()}")
        try:
            yield staging
            if self.exists():
                raise FileExistsError(self.path)
            if not self._fs.rename(staging._path, self._path):
                raise OSError(f"could not rename {staging.path} to {self.path}")
        except BaseException:
            self._fs.delete(staging._path, True)
            raise

    def _hadoop(self, class_name: str) -> Any:
        return getattr(self.spark._jvm, f"org.apache.hadoop.{class_name}")


class ManagedFolder(Location):
    """A new folder under ``parent``, owned by this run. Only managed folders support removal.

    A ``temporary`` folder is deleted on application exit unless it was removed earlier.
    """

    def __init__(self, parent: Location, prefix: str, temporary: bool = False):
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{unique_name()}")
        self.make_folder()
        if temporary:
            self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)


class FolderSequence:
    """An append-only sequence of atomically committed ``<label>=<number>-<name>`` subfolders."""

    def __init__(self, folder: Location, label: str):
        self.folder = folder
        self._label = label
        self._entry = re.compile(rf"{label}=(\d{{9}})-(.+)")

    def entries(self) -> dict[str, str]:
        """Return a mapping of entry names to subfolder names, oldest first."""
        matches = filter(None, map(self._entry.fullmatch, self.folder.names()))
        return {match[2]: match[0] for match in matches}

    def latest(self) -> Location | None:
        entries = list(self.entries().values())
        return self.folder / entries[-1] if entries else None

    def add(
        self, write_fn: Callable[[Location], None], name: str | None = None
    ) -> Location:
        """Call ``write_fn`` to create a staging folder, then commit it as the latest entry."""
        numbers = (
            int(self._entry.fullmatch(entry)[1]) for entry in self.entries().values()
        )
        next_number = max(numbers, default=0) + 1
        entry = self.folder / f"{self._label}={next_number:09d}-{name or unique_name()}"
        with entry.staged() as staging:
            write_fn(staging)
        return entry
