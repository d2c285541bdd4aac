"""File and directory operations on any Hadoop-compatible file system (local, HDFS, cloud storage)."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or directory path, resolved with the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    @classmethod
    def of_uri(cls, spark: SparkSession, uri: str) -> Location:
        """Create a location from a percent-encoded URI, the form in which Spark reports input files."""
        return cls(spark, unquote(uri))

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, join(self.path, name))

    def exists(self) -> bool:
        return self._file_system().exists(self._hadoop_path())

    def is_file(self) -> bool:
        return self._file_system().isFile(self._hadoop_path())

    def modified_ms(self) -> int | None:
        """Return the modification time in epoch milliseconds, or None if the path does not exist."""
        if not self.exists():
            return None
        return (
            self._file_system().getFileStatus(self._hadoop_path()).getModificationTime()
        )

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, skipping hidden entries as Spark does."""
        if not self.exists():
            return []
        entries = self._file_system().listStatus(self._hadoop_path())
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def make_folder(self) -> Location:
        self._file_system().mkdirs(self._hadoop_path())
        return self

    def move_to(self, target: Location) -> None:
        """Rename this path to ``target``, raising FileExistsError rather than overwriting it."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._file_system().rename(self._hadoop_path(), target._hadoop_path()):
            raise OSError(f"could not move {self.path} to {target.path}")

    def write_text(self, text: str) -> None:
        """Atomically write a small text file. The file must not already exist."""
        temp_file = Location(
            self.spark, join(self.path.rpartition("/")[0], f"_draft-{uuid.uuid4().hex}")
        )
        stream = self._file_system().create(temp_file._hadoop_path(), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def read_text(self) -> str:
        stream = self._file_system().open(self._hadoop_path())
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    def _file_system(self):
        return self._hadoop_path().getFileSystem(self.spark._jsc.hadoopConfiguration())


class ManagedFolders:
    """Registry of directories created by this process. The library never deletes any others."""

    def __init__(self) -> None:
        self._folders: list[Location] = []

    def __iter__(self):
        return iter(list(self._folders))

    def add(self, created: Location) -> Location:
        self._folders.append(created)
        return created

    def remove(self, folder: Location) -> None:
        """Delete a directory registered with `add`. Raise ValueError for any other path."""
        if folder not in self._folders:
            raise ValueError(f"{folder.path} was not created by this process")
        self._folders.remove(folder)
        folder._file_system().delete(folder._hadoop_path(), True)


def join(path: str, *segments: str) -> str:
    """Append segments to a path or URI."""
    return "/".join([str(path).rstrip("/"), *segments])
