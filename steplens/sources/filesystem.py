"""File operations missing from the DataFrame API, for any Hadoop file system available to the session."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


class Location:
    """A file or folder at any path Spark supports: local, ``hdfs://``, ``s3a://`` and so on."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path)
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def absolute(self) -> str:
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        return self._system.isDirectory(self._path)

    def names(self) -> list[str]:
        """List the folder's entry names in sorted order. Use only for small folders."""
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )

    def size(self) -> tuple[int, int]:
        """Return the recursive file count and total size in bytes of this location."""
        summary = self._system.getContentSummary(self._path)
        return summary.getFileCount(), summary.getLength()

    def status(self) -> tuple[int, int]:
        """Return the file's size in bytes and modification time in epoch milliseconds."""
        status = self._system.getFileStatus(self._path)
        return status.getLen(), status.getModificationTime()

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create the file atomically by renaming a temporary file. The target must not already exist.

        The existence check runs before the rename. On file systems where a rename can overwrite, such as object
        stores, two concurrent writers can both succeed.
        """
        temp_file = Location(self.spark, f"{self.path}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_file._path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.exists() or not self._system.rename(temp_file._path, self._path):
            raise FileExistsError(self.path)


class TemporaryFolder(Location):
    """A new, uniquely named folder inside ``parent``. This is the only location type that supports deletion."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        """Remove the folder now instead of when Spark exits."""
        self._system.cancelDeleteOnExit(self._path)
        self._system.delete(self._path, True)


def escape_glob_path(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(path))
