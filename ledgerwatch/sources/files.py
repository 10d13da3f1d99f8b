"""File utilities for any Hadoop-compatible file system available to the Spark session."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession


def short_hash(*values: object) -> str:
    """Return a truncated SHA-256 hash of the values."""
    return hashlib.sha256(" ".join(map(str, values)).encode()).hexdigest()[:16]


class Location:
    """A file or directory, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._fs.makeQualified(self._path).toString()

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted non-hidden entry names, or an empty list if the directory is missing."""
        entries = self._fs.listStatus(self._path) if self.exists() else []
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith((".", "_")))

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._summary().getLength()

    def describe_files(self) -> str:
        """Describe the file count and total size, which copies preserve but rewrites rarely do."""
        summary = self._summary()
        return f"{summary.getFileCount()} files of {summary.getLength()} bytes"

    def version(self) -> tuple[str, str, int]:
        """Return the path, file stats and modification time. Changes on a rewrite or a copy."""
        file_stats = self.describe_files()
        return (
            str(self),
            file_stats,
            self._fs.getFileStatus(self._path).getModificationTime(),
        )

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, text: str) -> None:
        """Create a file atomically. An existing file is never overwritten."""
        temp_file = Location(
            self._spark, f"{self._path.getParent()}/.{uuid.uuid4().hex}"
        )
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def move_to(self, target: Location) -> None:
        if target.exists():
            raise FileExistsError(str(target))
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def _summary(self):
        if not self.exists():
            raise FileNotFoundError(str(self))
        return self._fs.getContentSummary(self._path)


class TemporaryFolder(Location):
    """A new, uniquely named directory that is deleted on application exit if not removed earlier.

    This is the only kind of path that the library ever deletes.
    """

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/staging-{uuid.uuid4().hex}")
        self.make_folder()
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)
