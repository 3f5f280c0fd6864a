"""Read and write logs stored as one pretty-printed JSON array per file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json
from pyspark.sql.types import StructType

from siftyard.operators.packing import pack_json
from siftyard.sources.files import exists
from siftyard.sources.tables import empty_table

# Multiline JSON files are not splittable, so keep them small.
ROWS_PER_FILE = 20_000


def read_json_arrays(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read one row per array element. A missing path yields no rows; a malformed file fails."""
    if not exists(spark, path):
        return empty_table(spark, schema)
    return spark.read.json(
        path, schema, multiLine=True, mode="FAILFAST", encoding="UTF-8"
    )


def append_json_arrays(df: DataFrame, folder: str) -> None:
    """Append the rows to ``folder`` as new files, leaving existing files unchanged."""
    pretty_json = to_json(struct("*"), {"pretty": "true"})
    arrays_df = pack_json(df, pretty_json, ROWS_PER_FILE, separator=",\n").select(
        "packed"
    )
    arrays_df.write.mode("append").option("maxRecordsPerFile", 1).text(folder)
