"""Versioned tables that are replaced atomically, without deleting existing data.

A directory holds numbered Parquet versions, and the latest complete one is current. A job can
therefore read the table it is replacing, and a failed run leaves the previous version in place.
Only one writer is supported at a time. Old versions are left to the storage retention policy.
"""

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from siftyard.sources.files import exists, glob_paths, touch
from siftyard.sources.tables import empty_table, write_table

_SUCCESS_MARKER = "_SUCCESS"


def write_version(df: DataFrame, folder: str, **options: Any) -> DataFrame:
    """Write and commit a new version, and return the stored table. See ``write_table``."""
    path = next_version_path(df.sparkSession, folder)
    stored_df = write_table(df, path, **options)
    mark_complete(df.sparkSession, path)
    return stored_df


def read_current(
    spark: SparkSession, folder: str, initial_schema: StructType | str | None = None
) -> DataFrame:
    """Read the current version, or read ``folder`` as a plain Parquet table if there is none.

    If ``initial_schema`` is given, an empty or missing table yields an empty DataFrame.
    """
    if current_path := current_version_path(spark, folder):
        return spark.read.parquet(current_path)
    if initial_schema is None or _has_data_files(spark, folder, initial_schema):
        return spark.read.parquet(folder)
    return empty_table(spark, initial_schema)


def current_version_path(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the latest complete version, or None if there is none."""
    markers = glob_paths(spark, f"{folder}/version-*/{_SUCCESS_MARKER}")
    return markers[-1].removesuffix(f"/{_SUCCESS_MARKER}") if markers else None


def next_version_path(spark: SparkSession, folder: str) -> str:
    """Return the path for a new version, numbered after all existing ones, complete or not."""
    versions = glob_paths(spark, f"{folder}/version-*")
    return version_path(
        folder, int(versions[-1].rpartition("-")[2]) + 1 if versions else 0
    )


def version_path(folder: str, version: int) -> str:
    """Return a version's path, zero-padded so that paths sort in version order."""
    return f"{folder}/version-{version:012d}"


def mark_complete(spark: SparkSession, path: str) -> None:
    """Commit a version with a ``_SUCCESS`` marker, which Spark also writes unless disabled."""
    touch(spark, f"{path}/{_SUCCESS_MARKER}")


def _has_data_files(spark: SparkSession, folder: str, schema: StructType | str) -> bool:
    return exists(spark, folder) and bool(
        spark.read.schema(schema).parquet(folder).inputFiles()
    )
