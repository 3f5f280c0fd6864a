"""Read and write CSV files with lossless round trips.

The dialect is RFC 4180. An unquoted empty field is null, and ``""`` is an empty string.
"""

import re
from collections import defaultdict
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, lit, octet_length, replace
from pyspark.sql.types import StructType

from siftyard.plans.evaluation import union_all

_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Overrides the default ``nullValue``, which would make Spark read empty strings as null.
_NULL_SENTINEL = "\x00siftyard:null"
_GLOB_METACHARACTERS = re.compile(r"[\\*?\[\]{}]")


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    *,
    header: bool = True,
    multiline: bool | None = None,
) -> DataFrame:
    """Read CSV files. Without a schema, an extra pass infers the column types.

    Files with multiline values must each be read by a single task, while the rest are splittable.
    A quick parallel scan detects which files have such values. If you already know, set
    ``multiline`` to skip that scan.
    """

    def read_files(
        paths: Sequence[str], is_multiline: bool, schema: StructType | str | None
    ) -> DataFrame:
        options = {
            "header": header,
            "multiLine": is_multiline,
            "nullValue": _NULL_SENTINEL,
        }
        reader = spark.read.options(**_DIALECT, **options, inferSchema=schema is None)
        return reader.csv(list(paths), schema=schema)

    groups = (
        _group_files_by_multiline(spark, path)
        if multiline is None
        else {multiline: [path]}
    )
    if len(groups) < 2:
        return read_files([path], any(groups), schema)
    schema = schema or read_files([path], True, None).schema
    return union_all(
        read_files(paths, is_multiline, schema)
        for is_multiline, paths in groups.items()
    )


def write_csv(
    df: DataFrame, folder: str, *, header: bool = True, mode: str = "error"
) -> DataFrame:
    """Write one CSV file per task and read the output directory back."""
    df.write.mode(mode).options(**_DIALECT, header=header).csv(folder)
    return read_csv(df.sparkSession, folder, df.schema, header=header, multiline=True)


def _group_files_by_multiline(spark: SparkSession, path: str) -> dict[bool, list[str]]:
    """Group files by whether they have multiline values, i.e. a line with an odd quote count."""
    quote_count = octet_length("value") - octet_length(replace("value", lit('"')))
    files_df = (
        spark.read.text(path)
        .groupBy("_metadata.file_path")
        .agg(bool_or(quote_count % 2 == 1))
    )
    groups = defaultdict(list)
    for uri, is_multiline in files_df.collect():
        groups[is_multiline].append(_GLOB_METACHARACTERS.sub(r"\\\g<0>", unquote(uri)))
    return groups
