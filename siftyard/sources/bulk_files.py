"""Read bulk change files, which consist of alternating action and document lines.

An action looks like ``{"update": {"_index": "products", "_id": 7, "if_seq_no": 2}}``. Deletes also
require a document line. A file never needs to fit in a single task.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    get,
    lead,
    lit,
    map_entries,
    min_by,
    monotonically_increasing_id,
    parse_url,
    replace,
    row_number,
    size,
    split,
    url_decode,
    when,
)

from siftyard.functions.json_values import (
    as_long,
    as_text,
    coerce_long,
    is_object,
    parse_object,
)
from siftyard.functions.predicates import none_of
from siftyard.plans.evaluation import evaluate_once
from siftyard.plans.scratch import materialize
from siftyard.session import configured
from siftyard.sources.files import depth

OPERATIONS = ("index", "create", "update", "delete")
# Lines are paired in blocks of this size, so that a large file is distributed across tasks.
LINES_PER_BLOCK = 65_536

_ACTION = "map<string, struct<_id: variant, _index: variant, if_seq_no: variant>>"
_FEWEST_SPLITS = "spark.sql.files.minPartitionNum"


def read_bulk_files(spark: SparkSession, folder: str, default_table: str) -> DataFrame:
    """Parse each entry in ``folder`` with ``parse_bulk_lines`` and materialize the actions.

    An entry is a file, or a directory of part files concatenated in name order. Its lines are
    numbered from 1 and materialized only once, after pairing.
    """
    # Every scan must use the same input splits, but Spark's default depends on available executors.
    min_partitions = (
        spark.conf.get(_FEWEST_SPLITS, None) or spark.sparkContext.defaultParallelism
    )
    with configured(spark, _FEWEST_SPLITS, min_partitions):
        return materialize(
            parse_bulk_lines(_read_numbered_lines(spark, folder), default_table)
        )


def parse_bulk_lines(lines: DataFrame, default_table: str) -> DataFrame:
    """Parse each file's non-blank lines in pairs. A malformed pair does not misalign later ones.

    Returns one row per pair or unpaired last line, with ``file_name``, the ``line_no`` of its first
    line, its ``action_no`` in the file, both lines (``action``, ``document``) and a ``status``:
    unpaired, bad_action, bad_document or ok. Only ok rows have ``op``, ``target_table``, ``id``
    and, if the action specifies it, ``if_seq_no``.
    """
    pairs = _pair_lines(lines.filter(col("line").rlike(r"(?U)\S")))
    parsed_df = evaluate_once(
        pairs,
        verbs=map_entries(parse_object("action", _ACTION)),
        sound=is_object("document"),
    )
    action = when(size("verbs") == 1, get("verbs", 0))
    action_cols = {
        "op": action.key,
        "target_table": coalesce(as_text(action.value["_index"]), lit(default_table)),
        "id": coerce_long(action.value["_id"]),
        "if_seq_no": as_long(action.value["if_seq_no"]),
    }
    status = (
        when(col("document").isNull(), "unpaired")
        .when(
            none_of(col("op").isin(*OPERATIONS) & col("id").isNotNull()), "bad_action"
        )
        .when(~col("sound"), "bad_document")
        .otherwise("ok")
    )
    masked_cols = (
        when(col("status") == "ok", col(name)).alias(name) for name in action_cols
    )
    validated_df = evaluate_once(parsed_df, **action_cols).withColumn("status", status)
    return validated_df.select(*pairs.columns, "status", *masked_cols)


def _read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``(file_name, line_no, line)``. An extra scan computes each split's line offset."""
    lines = spark.read.text(folder, recursiveFileLookup=True).select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("row"),
        col("value").alias("line"),
    )
    split_keys = ["file_path", "file_block_start"]
    entry_name = split(parse_url("file_path", lit("PATH")), "/")[
        depth(spark, folder) + 1
    ]
    last_line_no = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy(*split_keys)
    )
    offsets = materialize(
        lines.groupBy(split_keys)
        .agg(F.max("row").alias("last_row"), count("*").alias("lines"))
        .withColumn("file_name", url_decode(replace(entry_name, lit("+"), lit("%2B"))))
        .select(
            *split_keys, "file_name", (last_line_no - col("last_row")).alias("shift")
        )
    )
    return lines.join(offsets, split_keys).selectExpr(
        "file_name", "row + shift AS line_no", "line"
    )


def _pair_lines(lines: DataFrame) -> DataFrame:
    """Pair each action line with the document line that follows it.

    Blocks are processed in parallel. Each needs only the number of preceding lines in its file and
    the first line of the next block.
    """
    block_keys = ["file_name", "block"]
    block_lines = lines.withColumn("block", expr(f"line_no DIV {LINES_PER_BLOCK}"))
    file_window = Window.partitionBy("file_name").orderBy("block")
    block_boundaries = (
        block_lines.groupBy(block_keys)
        .agg(count("*").alias("lines"), min_by("line", "line_no").alias("first_line"))
        .select(
            *block_keys,
            (F.sum("lines").over(file_window) - col("lines")).alias("lines_before"),
            lead("first_line").over(file_window).alias("line_after"),
        )
    )
    block_window = Window.partitionBy(*block_keys).orderBy("line_no")
    return (
        block_lines.withColumns(
            {
                "place": row_number().over(block_window),
                "next_line": lead("line").over(block_window),
            }
        )
        .join(block_boundaries, block_keys)
        .filter("(lines_before + place) % 2 = 1")
        .selectExpr(
            "file_name",
            "line_no",
            "(lines_before + place + 1) DIV 2 AS action_no",
            "line AS action",
            "coalesce(next_line, line_after) AS document",
        )
    )
