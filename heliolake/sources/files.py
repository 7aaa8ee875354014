"""File system helpers for tables and models on any Hadoop-compatible storage."""

import re
from contextlib import closing

from pyspark.sql import SparkSession

# Size limit for files read fully into memory, such as a model that is then sent to every executor.
MAX_FILE_BYTES_SETTING = "spark.heliolake.maxModelBytes"
DEFAULT_MAX_FILE_BYTES = 256 * 1024 * 1024


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A directory accessed through the Hadoop FileSystem API, using the session's configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._spark = spark
        self._path_of = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path_of(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        """Return whether the file or directory exists."""
        return self._files.exists(self._path_of(self / name))

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to this directory."""
        matches = self._files.globStatus(
            self._path_of(f"{escape_glob(self.path)}/{pattern}")
        )
        if not matches:
            return []
        # Concatenate the paths in the JVM so the whole listing is transferred in a single Py4J call.
        paths = getattr(self._spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            matches
        )
        joined_paths = (
            getattr(self._spark._jvm, "scala.collection.mutable.ArraySeq")
            .make(paths)
            .mkString("\0")
        )
        root = (
            self._files.makeQualified(self._path_of(self.path)).toString().rstrip("/")
        )
        return sorted(path[len(root) + 1 :] for path in joined_paths.split("\0"))

    def read_bytes(self, name: str) -> bytes:
        """Read a small file, raising ``ValueError`` if it exceeds the configured size limit."""
        path = self._path_of(self / name)
        max_bytes = int(
            self._spark.conf.get(MAX_FILE_BYTES_SETTING, str(DEFAULT_MAX_FILE_BYTES))
        )
        if self._files.getFileStatus(path).getLen() > max_bytes:
            raise ValueError(
                f"{self / name} is larger than {MAX_FILE_BYTES_SETTING}, {max_bytes} bytes"
            )
        with closing(self._files.open(path)) as stream:
            return bytes(stream.readAllBytes())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create a small file, raising ``FileExistsError`` if it already exists."""
        if self.has(name):
            raise FileExistsError(self / name)
        with closing(self._files.create(self._path_of(self / name), False)) as stream:
            stream.write(bytearray(content))

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or directory in one operation, raising ``OSError`` if the target exists or it fails."""
        source = self._path_of(self / name)
        target = self._path_of(self / new_name)
        if self.has(new_name) or not self._files.rename(source, target):
            raise OSError(f"cannot rename {self / name} to {new_name}")

    def remove(self, name: str) -> None:
        """Recursively delete a file or directory. Use only on paths that the caller wrote."""
        self._files.delete(self._path_of(self / name), True)
