"""Filesystem operations missing from the DataFrame API, for any Hadoop-compatible filesystem."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession

MAX_SETTINGS_BYTES = 16 * 1024 * 1024


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether the file or directory exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of path components, counted from the filesystem root."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).depth()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI that resolves the same way on every node."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of the files under a path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_settings_file(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file, such as a list of rules, to embed in a query plan."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.getFileStatus(hadoop_path).getLen() > MAX_SETTINGS_BYTES:
        raise ValueError(f"{path} is larger than {MAX_SETTINGS_BYTES} bytes")
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file and its parent directories, unless it already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.createNewFile(hadoop_path)


class TemporaryFolder:
    """A uniquely named temporary directory, deleted on application exit unless published."""

    def __init__(self, spark: SparkSession, parent: str):
        self._spark = spark
        self.path = f"{parent.rstrip('/')}/siftyard-{uuid.uuid4().hex}"
        self._store, self._location = _get_filesystem_and_path(spark, self.path)
        self._store.mkdirs(self._location)
        self._store.deleteOnExit(self._location)

    def publish(self, path: str) -> None:
        """Move the directory to a permanent path, which must not already exist."""
        _, target = _get_filesystem_and_path(self._spark, path)
        self._store.mkdirs(target.getParent())
        if self._store.exists(target) or not self._store.rename(self._location, target):
            raise OSError(f"{self.path} could not be moved to {path}")
        self._store.cancelDeleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._store.delete(self._location, True)
        self._store.cancelDeleteOnExit(self._location)
