"""Small-file I/O on any file system Spark supports: HDFS, an object store or a local disk."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class ConcurrentWriteError(RuntimeError):
    """Another job wrote the same record first."""


class Folder:
    """A folder accessed through the Hadoop FileSystem API with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._to_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def sizes(self, pattern: str) -> dict[str, int]:
        """Return the size in bytes of each file matching a glob, keyed by relative path."""
        depth = pattern.count("/") + 1
        return {
            "/".join(status.getPath().toString().split("/")[-depth:]): status.getLen()
            for status in self._fs.globStatus(self._at(pattern)) or ()
        }

    def last_name(self, pattern: str) -> str | None:
        """Return the name of the last glob match in sort order, or None if nothing matches."""
        matches = self._fs.globStatus(self._at(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def holds(self, name: str) -> bool:
        return self._fs.exists(self._at(name))

    def rename(self, name: str, new_name: str) -> None:
        if self.holds(new_name) or not self._fs.rename(
            self._at(name), self._at(new_name)
        ):
            raise ConcurrentWriteError(
                f"{self.path}/{name} could not become {new_name}"
            )

    def read_record(self, name: str) -> dict:
        stream = self._fs.open(self._at(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_record(self, name: str, record: dict) -> None:
        """Write a new JSON record via a temp file and rename, so partial writes are never visible."""
        temp_path = self._at(f"_draft-{uuid4().hex}")
        target_path = self._at(name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(json.dumps(record, default=str).encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            self._fs.delete(temp_path, False)
            raise ConcurrentWriteError(f"{self.path}/{name} was written by another job")

    @contextmanager
    def new_subfolder(self, prefix: str = "") -> Iterator[str]:
        """Yield a unique subfolder name to write to, and delete the subfolder on failure."""
        name = prefix + uuid4().hex
        try:
            yield name
        except Exception:
            self._fs.delete(self._at(name), True)
            raise

    def temporary_subfolder(self, prefix: str = "") -> tuple[str, Callable[[], None]]:
        """Create a subfolder that is deleted when the application exits.

        Returns its path and a cleanup callback that deletes it earlier.
        """
        name = prefix + uuid4().hex
        temp_path = self._at(name)
        self._fs.mkdirs(temp_path)
        self._fs.deleteOnExit(temp_path)

        def cleanup() -> None:
            self._fs.delete(temp_path, True)
            self._fs.cancelDeleteOnExit(temp_path)

        return f"{self.path}/{name}", cleanup

    def _at(self, name: str):
        return self._to_path(f"{self.path}/{name}")


class Journal:
    """An append-only log of sequentially numbered JSON records. The highest number is current."""

    def __init__(self, spark: SparkSession, path: str):
        self.folder = Folder(spark, path)
        self._last_seen = 0

    def last_number(self) -> int:
        """Return the latest record number, or 0 if the journal is empty.

        Numbers are contiguous, so after the initial listing it is enough to probe for the next one.
        """
        number = self._last_seen or int(
            (self.folder.last_name("*.json") or "0").split(".")[0]
        )
        while number and self.folder.holds(f"{number + 1:010d}.json"):
            number += 1
        self._last_seen = number
        return number

    def read(self, number: int | None = None) -> dict | None:
        """Return record ``number`` (the latest by default), or None if the journal is empty."""
        number = number or self.last_number()
        return self.folder.read_record(f"{number:010d}.json") if number else None

    def write(self, record: dict, number: int | None = None) -> None:
        """Append a record. Pass its expected ``number`` to fail on a concurrent write."""
        number = number or self.last_number() + 1
        self.folder.write_record(f"{number:010d}.json", {**record, "number": number})
