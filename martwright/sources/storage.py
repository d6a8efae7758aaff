"""Path utilities for any Hadoop-compatible file system that Spark is configured to use."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def has_data_file(spark: SparkSession, directory: str) -> bool:
    """Return whether a directory directly contains a file, ignoring hidden and metadata files."""
    file_system, hadoop_path = resolve_path(spark, directory)
    files = file_system.listFiles(hadoop_path, False)
    while files.hasNext():
        if not files.next().getPath().getName().startswith(("_", ".")):
            return True
    return False


def get_modification_time(spark: SparkSession, path: str) -> int | None:
    """Return the modification time in epoch milliseconds, or None if the path does not exist."""
    file_system, hadoop_path = resolve_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    return file_system.getFileStatus(hadoop_path).getModificationTime()


def list_child_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a directory's entries, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_path(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        child.getPath().getName() for child in file_system.listStatus(hadoop_path)
    )


def mark_success(spark: SparkSession, directory: str) -> None:
    """Write the `_SUCCESS` marker that Spark uses to indicate a committed write."""
    file_system, marker_path = resolve_path(spark, f"{directory}/{SUCCESS_MARKER}")
    file_system.create(marker_path, True).close()


class OwnedFolder:
    """A directory owned by this run. The path must be new, so existing data is never deleted."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._file_system, self._hadoop_path = resolve_path(spark, path)
        if self._file_system.exists(self._hadoop_path):
            raise FileExistsError(path)

    def remove(self) -> None:
        """Recursively delete the directory."""
        self._file_system.delete(self._hadoop_path, True)
