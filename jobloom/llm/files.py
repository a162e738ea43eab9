"""Task-side file I/O for formats that Spark has no writer for.

Tasks access the folder through ``pyarrow.fs``. It must be shared by all executors and accessible to
Arrow: HDFS requires libhdfs, and object stores require credentials in the executor environment.
"""

import re
import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from typing import Self

import pyarrow as pa
from pyarrow.fs import FileSystem

from jobloom.sources.filesystem import Location


@dataclass(frozen=True)
class TaskFolder:
    """A serializable folder reference for use in Spark tasks."""

    uri: str

    @classmethod
    def at(cls, folder: Location) -> Self:
        return cls(re.sub(r"^s3[an]:", "s3:", folder.uri()))

    def open(self, name: str) -> pa.NativeFile:
        filesystem, root = FileSystem.from_uri(self.uri)
        return filesystem.open_input_file(f"{root}/{name}")

    def write_draft(self, chunks: Iterable[bytes]) -> str:
        """Write a hidden temporary file unique to this task attempt and return its name."""
        filesystem, root = FileSystem.from_uri(self.uri)
        temp_name = f".{uuid.uuid4().hex}.draft"
        with filesystem.open_output_stream(
            f"{root}/{temp_name}", buffer_size=1 << 20
        ) as stream:
            for chunk in chunks:
                stream.write(chunk)
        return temp_name

    def publish(self, temp_name: str, name: str) -> None:
        """Rename a completed temporary file to ``name``, overwriting earlier attempts' output."""
        filesystem, root = FileSystem.from_uri(self.uri)
        filesystem.move(f"{root}/{temp_name}", f"{root}/{name}")
