"""Helpers for small marker files on any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or a mounted disk. Path arguments are relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root = self._new_path(location)
        self._fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.location: str = self._fs.makeQualified(root).toString()

    def path(self, rel_path: str) -> str:
        """Return the fully qualified path of `rel_path`."""
        return f"{self.location}/{rel_path}"

    def exists(self, rel_path: str) -> bool:
        """Return whether a file or directory exists at `rel_path`."""
        return self._fs.exists(self._hadoop_path(rel_path))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        depth = pattern.count("/") + 1
        matches = self._fs.globStatus(self._hadoop_path(pattern)) or []
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        )

    def has_match(self, pattern: str) -> bool:
        """Return whether any path matches a glob pattern."""
        return bool(self._fs.globStatus(self._hadoop_path(pattern)))

    def make(self, rel_path: str) -> None:
        """Create an empty directory."""
        self._fs.mkdirs(self._hadoop_path(rel_path))

    def create(self, rel_path: str, content: str | bytes = "") -> None:
        """Write a new file. Fails if the path already exists, so it can be used as a lock."""
        stream = self._fs.create(self._hadoop_path(rel_path), False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()

    def read(self, rel_path: str) -> str:
        """Read a small file as text."""
        stream = self._fs.open(self._hadoop_path(rel_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def remove(self, rel_path: str) -> None:
        """Recursively delete a directory that the caller created."""
        self._fs.delete(self._hadoop_path(rel_path), True)

    def remove_at_exit(self, rel_path: str) -> None:
        """Mark a directory that the caller created for deletion when the application exits."""
        self._fs.deleteOnExit(self._hadoop_path(rel_path))

    def _hadoop_path(self, rel_path: str):
        return self._new_path(self.path(rel_path))
