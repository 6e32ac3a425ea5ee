"""File system operations that Spark's readers and writers do not provide."""

import re
import uuid
from collections.abc import Callable
from contextlib import closing
from typing import NamedTuple

from pyspark.sql import SparkSession


def literal_path(path: str) -> str:
    """Escape glob characters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A folder on any file system accessible to the cluster's Hadoop client."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._to_path(self.path)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self._file_system.exists(self._path):
            return []
        statuses = self._file_system.listStatus(self._path)
        # Join the paths in the JVM to avoid a Py4J round trip per entry.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        return sorted(path.rpartition("/")[2] for path in joined.split("\0") if path)

    def files(self, pattern: str = "*") -> dict[str, int]:
        """Return the sizes of files matching a glob pattern, keyed by name. Does not recurse."""
        if not self._file_system.exists(self._path):
            return {}
        glob_filter = getattr(self._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
        matches = self._file_system.listStatus(self._path, glob_filter)
        return {
            file.getPath().getName(): file.getLen() for file in matches if file.isFile()
        }

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a folder."""
        return self._file_system.isFile(self._path)

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._file_system.makeQualified(self._path).toString()

    def uri_of(self, name: str) -> str:
        """Return the encoded URI of an entry in the folder."""
        return self._to_path(f"{self.qualified()}/{name}").toUri().toString()

    def size(self) -> int:
        """Return the total size in bytes of the folder or file at this path."""
        return self._file_system.getContentSummary(self._path).getLength()

    def read_text(self, name: str) -> str | None:
        """Read a small text file in the folder, returning None if it does not exist."""
        file_path = self._path.suffix(f"/{name}")
        if not self._file_system.exists(file_path):
            return None
        with closing(self._file_system.open(file_path)) as stream:
            return stream.readAllBytes().decode()


class OwnedFile(NamedTuple):
    """A file moved out of an `OwnedFolder`, with a callback that deletes it."""

    path: str
    remove: Callable[[], object]


class OwnedFolder(Folder):
    """A uniquely named folder created by this process. Only these folders can be deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self._file_system.mkdirs(self._path)

    def touch(self, name: str) -> None:
        """Create an empty file in the folder."""
        self._file_system.create(self._path.suffix(f"/{name}")).close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file to the folder."""
        with closing(self._file_system.create(self._path.suffix(f"/{name}"))) as stream:
            stream.write(text.encode())

    def move_out(self, name: str, path: str) -> OwnedFile:
        """Move a file to `path`, which must not already exist. Its checksum file is not moved."""
        fs, target = self._file_system, self._to_path(path)
        checksum_fs_class = "org.apache.hadoop.fs.ChecksumFileSystem"
        if self._jvm.py4j.reflection.TypeUtil.isInstanceOf(checksum_fs_class, fs):
            fs = fs.getRawFileSystem()
        if fs.exists(target) or not fs.rename(self._path.suffix(f"/{name}"), target):
            raise OSError(f"could not move {self.path}/{name} to {path}")
        return OwnedFile(path, lambda: fs.delete(target, False))

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._file_system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Mark the folder for deletion when the application exits."""
        self._file_system.deleteOnExit(self._path)
