"""Partition directory utilities for any Hadoop-compatible file system."""

import re
from urllib.parse import unquote

from pyspark.sql import SparkSession

_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Characters that Spark escapes in partition directory names.
_ESCAPED = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")


class MissingTableError(FileNotFoundError):
    """Raised when a table or the requested partition has not been written."""


def partition_folder(table_path: str, column: str, value: object) -> str:
    """Return the directory that ``partitionBy(column)`` would write ``value`` to."""
    escaped_value = _ESCAPED.sub(lambda match: f"%{ord(match[0]):02X}", str(value))
    return f"{table_path}/{column}={escaped_value or _DEFAULT_PARTITION}"


def partition_values(
    spark: SparkSession, table_path: str, column: str, marker: str | None = None
) -> list[str]:
    """Return sorted partition values, optionally only for partitions with a ``marker`` file."""
    pattern = f"{table_path}/{column}=*" + (f"/{marker}" if marker else "")
    dir_names = [
        path.split("/")[-2 if marker else -1] for path in matching_paths(spark, pattern)
    ]
    escaped_values = [dir_name.removeprefix(f"{column}=") for dir_name in dir_names]
    return sorted(
        "" if value == _DEFAULT_PARTITION else unquote(value)
        for value in escaped_values
    )


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and directories that match a glob pattern."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    ]


def touch(spark: SparkSession, marker_path: str) -> None:
    """Create an empty marker file if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, marker_path)
    file_system.createNewFile(path)


def remove(spark: SparkSession, scratch_dir: str) -> None:
    """Recursively delete a scratch directory created by this run."""
    file_system, path = _resolve_hadoop_path(spark, scratch_dir)
    file_system.delete(path, True)


def remove_at_exit(spark: SparkSession, scratch_dir: str) -> None:
    """Mark a scratch directory created by this run for deletion when the application exits."""
    file_system, path = _resolve_hadoop_path(spark, scratch_dir)
    file_system.deleteOnExit(path)


def _resolve_hadoop_path(spark: SparkSession, location: str) -> tuple:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
