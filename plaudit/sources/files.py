"""File system operations that Spark's readers and writers do not provide."""

from itertools import permutations

from py4j.java_collections import JavaArray
from pyspark.sql import SparkSession


class Folder:
    """A directory on any file system that the session can access: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(self.path)
        self._file_system = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def child(self, name: str) -> "Folder":
        return Folder(self._spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._file_system.exists(self._root)

    def uri(self) -> str:
        """Return the directory's normalized, fully qualified URI."""
        return self._file_system.makeQualified(self._root).toString()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        statuses = self._file_system.listStatus(self._root) if self.exists() else None
        return sorted(parts[-1] for parts in self._paths(statuses))

    def names_holding(self, marker: str) -> list[str]:
        """Return the sorted names of subdirectories that contain a file named ``marker``."""
        statuses = self._file_system.globStatus(
            self._hadoop_path(self._root, f"*/{marker}")
        )
        return sorted(parts[-2] for parts in self._paths(statuses))

    def touch(self, relative_path: str) -> None:
        """Create an empty file, failing if it already exists."""
        self._file_system.create(
            self._hadoop_path(self._root, relative_path), False
        ).close()

    def remove_file(self, name: str) -> None:
        """Delete one file. Callers must only pass files that they wrote during this run."""
        self._file_system.delete(self._hadoop_path(self._root, name), False)

    def _paths(self, statuses: JavaArray | None) -> list[list[str]]:
        """Return each path's components, fetching all paths at once to avoid a JVM round trip per path."""
        if not statuses:
            return []
        paths = getattr(self._spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            statuses
        )
        joined = (
            getattr(self._spark._jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\0")
        )
        return [path.split("/") for path in joined.split("\0")]


def require_disjoint_paths(spark: SparkSession, *paths: str) -> None:
    """Raise if two paths resolve to the same location or one is nested under another."""
    locations = [(path, Folder(spark, path).uri().rstrip("/") + "/") for path in paths]
    for (inner, inner_uri), (outer, outer_uri) in permutations(locations, 2):
        if inner_uri.startswith(outer_uri):
            raise ValueError(f"{inner} overlaps {outer}; give each a folder of its own")
