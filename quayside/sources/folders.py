"""Folder operations on any file system accessible to the Spark session."""

import re
from functools import cache, partial

from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

from quayside.sources.file_tree import FileTree


class Folder:
    """Metadata operations on a folder. Supports list, create and move, but never overwrites or deletes."""

    def __init__(self, spark: SparkSession, path: str):
        self._java = cache(partial(getattr, spark._jvm))
        self._hadoop_path = self._java("org.apache.hadoop.fs.Path")
        input_path = self._hadoop_path(path)
        self._file_system = input_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._file_system.makeQualified(input_path)
        self.path: str = self._root.toString()

    @classmethod
    def new(cls, spark: SparkSession, path: str) -> "Folder":
        """Create a folder, raising ``FileExistsError`` if the path already exists."""
        folder = cls(spark, path)
        if folder._file_system.exists(folder._root):
            raise FileExistsError(path)
        folder._file_system.mkdirs(folder._root)
        return folder

    def absolute_glob(self, pattern: str) -> str:
        """Make a relative glob pattern absolute, escaping any glob metacharacters in the folder's own path."""
        return re.sub(r"([\\*?\[\]{}])", r"\\\1", self.path) + f"/{pattern}"

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a relative glob pattern."""
        statuses = self._file_system.globStatus(
            self._hadoop_path(self.absolute_glob(pattern))
        )
        if not statuses:
            return []
        # Fetch all paths as one string, because each JVM call is slow and a store can have a large number of batches.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined = self._java("scala.Predef").genericWrapArray(paths).mkString("\0")
        return sorted(path.removeprefix(f"{self.path}/") for path in joined.split("\0"))

    def create_empty_file(self, relative_path: str) -> None:
        """Create an empty file, failing if it already exists."""
        self._file_system.create(
            self._hadoop_path(self._root, relative_path), False
        ).close()

    def move(self, source: str, destination: str) -> None:
        """Move a file or subfolder to another relative path, failing if the destination already exists."""
        source, destination = (
            self._hadoop_path(self._root, path) for path in (source, destination)
        )
        self._file_system.mkdirs(destination.getParent())
        if self._file_system.exists(destination) or not self._file_system.rename(
            source, destination
        ):
            raise OSError(f"Cannot move {source} to {destination}.")

    def for_tasks(self) -> FileTree:
        """Return a serializable view of this folder for use in Python tasks."""
        return FileTree(
            *arrow_fs.FileSystem.from_uri(
                re.sub("^s3[an]:", "s3:", self._root.toUri().toASCIIString())
            )
        )
