"""Hadoop file system operations that Spark's readers and writers don't provide."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on the file system identified by its URI: HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location.rstrip("/")
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self.file_system = self.path().getFileSystem(spark._jsc.hadoopConfiguration())

    def path(self, name: str = ""):
        """Return the Hadoop path of an entry, or of the directory itself."""
        return self._path_type(f"{self.location}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, independent of the working directory."""
        return self.file_system.makeQualified(self.path()).toString()

    def has(self, name: str) -> bool:
        """Return whether the entry exists."""
        return self.file_system.exists(self.path(name))

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        statuses = self.file_system.globStatus(self.path(pattern)) or []
        return sorted(status.getPath().getName() for status in statuses)

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self.file_system.open(self.path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small text file atomically. Fails if it already exists."""
        temp_name = f"{name}.{uuid4().hex}.draft"
        stream = self.file_system.create(self.path(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str, into: Folder | None = None) -> None:
        """Rename an entry, optionally into another directory on the same file system. Fails if the target exists."""
        target = (into or self).path(new_name)
        self.file_system.mkdirs(target.getParent())
        if self.file_system.exists(target) or not self.file_system.rename(
            self.path(name), target
        ):
            raise FileExistsError(target.toString())

    def remove(self, name: str = "") -> None:
        """Recursively delete an entry, or the directory itself. Use only on paths the caller created in this run."""
        self.file_system.delete(self.path(name), True)

    def create(self, name: str = "") -> None:
        """Create a subdirectory, or the directory itself."""
        self.file_system.mkdirs(self.path(name))
