"""File utilities built on the Hadoop FileSystem API, so they work on any file system that Spark can read."""

import re
import uuid
from contextlib import closing
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A folder on cluster storage. Names passed to its methods are resolved relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._path_class(path)
        self._files = self._root.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self.path = path.rstrip("/")

    @cached_property
    def location(self) -> str:
        """The fully qualified path, independent of the working directory."""
        return self._files.makeQualified(self._root).toString()

    def exists(self, name: str = ".") -> bool:
        return self._files.exists(self._inside(name))

    def find(self, pattern: str) -> list[str]:
        """Return the relative paths that match a glob pattern."""
        escaped_path = re.sub(r"([*?\[\]{}\\])", r"\\\1", self.path)
        statuses = self._files.globStatus(self._path_class(f"{escaped_path}/{pattern}"))
        if not statuses:
            return []
        # Fetch all paths as a single string, since every object fetched from the JVM costs a Py4J round trip.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        return f",{listing[1:-1]}".split(f",{self.location}/")[1:]

    def size(self, name: str = ".") -> int:
        return self._files.getContentSummary(self._inside(name)).getLength()

    def row_groups(self, name: str) -> int | None:
        """Count a Parquet file's row groups, which cap read parallelism. Return None if `name` isn't a file."""
        if not self._files.isFile(self._inside(name)):
            return None
        reader = self._jvm.org.apache.parquet.hadoop.ParquetFileReader.open(
            self._files.getConf(), self._inside(name)
        )
        with closing(reader):
            return reader.getRowGroups().size()

    def read_text(self, name: str) -> str:
        with closing(self._files.open(self._inside(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_once(self, name: str, text: str = "") -> None:
        """Create a small file unless it already exists."""
        if not self.exists(name):
            self.write_text(name, text)

    def write_text(self, name: str, text: str) -> None:
        with closing(self._files.create(self._inside(name), True)) as stream:
            stream.write(text.encode())

    def _inside(self, name: str) -> JavaObject:
        return self._path_class(self._root, name)


class TemporaryFolder(Folder):
    """A randomly named folder, created on initialization. Only temporary folders support deletion."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")
        self._files.mkdirs(self._root)
        self._files.deleteOnExit(self._root)

    def hand_over(self, name: str, destination: str) -> None:
        """Move a file or subfolder to `destination` on the same file system."""
        if not self._files.rename(self._inside(name), self._path_class(destination)):
            raise OSError(f"Couldn't move {self.path}/{name} to {destination}")

    def remove_inside(self, name: str) -> None:
        """Recursively delete a file or subfolder of this folder."""
        if not re.fullmatch(r"\w[\w.=-]*(/\w[\w.=-]*)*", name):
            raise ValueError(f"{name!r} isn't a name inside the folder")
        self._files.delete(self._inside(name), True)

    def remove(self) -> None:
        """Delete the folder immediately rather than on application exit."""
        self._files.delete(self._root, True)
        self._files.cancelDeleteOnExit(self._root)
