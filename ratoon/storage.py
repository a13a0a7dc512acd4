"""Directory listings and small control files on any file system accessible to the Spark session.

Table data never goes through this module; executors read and write it directly.
"""

import json
import uuid
from collections.abc import Sequence
from typing import Any
from urllib.parse import quote, unquote

from pyspark.sql import SparkSession

# A journal entry's filename is its ten-digit sequence number followed by its title.
_ENTRY_FILE_PATTERN = "??????????-{}.json"


class StoragePath:
    """A path accessed through the Hadoop FileSystem API, so that it shares Spark's connectors and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._fs.makeQualified(self._path).toString()

    def __truediv__(self, child: str) -> "StoragePath":
        return StoragePath(self._spark, f"{self}/{child}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths matching ``pattern``, or an empty list if this directory is missing."""
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in self._matches(pattern)
        )

    def count(self, pattern: str) -> int:
        """Count the paths matching ``pattern``. Unlike ``glob``, this does not transfer them from the JVM."""
        return len(self._matches(pattern))

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8-sig")
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create this file atomically, so readers never see a partial write. Never overwrites an existing file."""
        if self.exists():
            raise FileExistsError(str(self))
        temp_file = StoragePath(
            self._spark,
            f"{self._path.getParent().toString()}/.draft-{uuid.uuid4().hex}",
        )
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._fs.rename(temp_file._path, self._path):
            raise OSError(f"could not publish {self}")

    def _matches(self, pattern: str) -> Sequence:
        return self._fs.globStatus(self._path.suffix(f"/{pattern}")) or []


class Journal:
    """A log of sequentially numbered JSON files, where the latest entry is the current state. Assumes a single writer.

    The log is append-only, so a job that fails at any point leaves the previous state intact.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = StoragePath(spark, path)

    def titles(self) -> list[str]:
        return [
            unquote(file.removesuffix(".json").partition("-")[2])
            for file in self._folder.glob(_ENTRY_FILE_PATTERN.format("*"))
        ]

    def has(self, title: str) -> bool:
        return self._folder.count(_ENTRY_FILE_PATTERN.format(quote(title, safe=""))) > 0

    def last(self) -> dict[str, Any] | None:
        if not (num_entries := self._length()):
            return None
        (file,) = self._folder.glob(f"{num_entries - 1:010d}-*.json")
        return json.loads((self._folder / file).read_text())

    def append(self, title: str, entry: dict[str, Any]) -> None:
        (
            self._folder / f"{self._length():010d}-{quote(title, safe='')}.json"
        ).publish_text(json.dumps(entry))

    def _length(self) -> int:
        return self._folder.count(_ENTRY_FILE_PATTERN.format("*"))
