"""Directory helpers for any Hadoop-compatible file system."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A directory that may not exist. `location` is its fully qualified URI."""

    def __init__(self, spark: SparkSession, location: str):
        path = spark._jvm.org.apache.hadoop.fs.Path(location)
        self._file_system = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._file_system.makeQualified(path)
        self.location = self._path.toString()

    def entries(self) -> list[str]:
        """List file and subdirectory names; empty if the directory does not exist."""
        if not self._file_system.exists(self._path):
            return []
        return [
            status.getPath().getName()
            for status in self._file_system.listStatus(self._path)
        ]


class NewFolder(Folder):
    """A newly created directory with a random name. Only these directories are ever deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str = ""):
        super().__init__(spark, f"{parent}/{prefix}{uuid.uuid4().hex}")
        self._file_system.mkdirs(self._path)

    def write_file(self, name: str, content: bytes) -> str:
        """Write a small file to the directory and return its URI."""
        path = self._path.suffix(f"/{name}")
        with closing(self._file_system.create(path)) as stream:
            stream.write(content)
        return path.toString()

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._file_system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Mark the directory for deletion when the application exits."""
        self._file_system.deleteOnExit(self._path)
