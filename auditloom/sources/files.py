"""File system operations that the DataFrame API lacks, for any Hadoop-compatible path."""

from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Files:
    """A wrapper around the Hadoop FileSystem API that uses the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._glob = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")
        self._settings = spark._jsc.hadoopConfiguration()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        fs, hadoop_path = self.locate(path)
        return fs.exists(hadoop_path)

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, which includes the scheme and is independent of the working directory."""
        fs, hadoop_path = self.locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def names(self, directory: str, prefix: str = "") -> list[str]:
        """List the sorted names in a directory that start with ``prefix``. A missing directory gives an empty list."""
        fs, hadoop_path = self.locate(directory)
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName()
            for status in fs.listStatus(hadoop_path, self._glob(f"{prefix}*"))
        )

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        fs, hadoop_path = self.locate(path)
        fs.mkdirs(hadoop_path)

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. ``target`` must not already exist."""
        fs, target_path = self.locate(target)
        if fs.exists(target_path):
            raise FileExistsError(target)
        if not fs.rename(self._path(source), target_path):
            raise OSError(f"could not move {source} to {target}")

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file. ``path`` must not already exist."""
        fs, hadoop_path = self.locate(path)
        with closing(fs.create(hadoop_path, False)) as stream:
            stream.write(bytearray(text, "utf-8"))

    def read_text(self, path: str) -> str | None:
        """Return the contents of a small text file, or None if it does not exist."""
        fs, hadoop_path = self.locate(path)
        if not fs.exists(hadoop_path):
            return None
        with closing(fs.open(hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def locate(self, path: str) -> tuple[JavaObject, JavaObject]:
        """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path
