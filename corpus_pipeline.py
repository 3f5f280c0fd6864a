"""Convert raw documents to token files: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes the session, the previous stage's output, and the data directory containing the
``labels`` and ``benchmark`` tables. All stages except the last return unmodified document rows.
Edge cases follow each operator's documentation: null text is treated as empty, duplicate rows and
rows with duplicate ids are evaluated by their text, extra columns pass through, and empty input
produces empty output.
"""

import argparse
from collections.abc import Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession

from siftyard.llm.decontamination import drop_contaminated
from siftyard.llm.mixing import mix_sources
from siftyard.llm.queries import (
    configure_arrow_batch_size,
    read_documents,
    rotating_weights,
    tokenize_and_verify,
)
from siftyard.llm.simhash import drop_near_duplicates
from siftyard.llm.toxicity import drop_toxic, train_toxicity
from siftyard.plans.scratch import scratch_folder, scratch_scope
from siftyard.session import build_session
from siftyard.sources.tables import table_path, write_table

TOKEN_DIR = "spark.siftyard.tokenDir"


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labels and drop the documents it flags."""
    configure_arrow_batch_size(spark)
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    return drop_toxic(docs, train_toxicity(docs, labels))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove SimHash near-duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or as a template variant."""
    return drop_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources with weights 5, 2 and 1, targeting the input's total word count.

    Each row appears at most three times.
    """
    return mix_sources(docs, rotating_weights, share=1.0, max_epochs=3).documents()


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files and return each row's location, length and checksum.

    Files are written to the directory set by the ``TOKEN_DIR`` session config. If it is unset, they
    go to a scratch directory that lasts for the lifetime of the application.
    """
    return tokenize_and_verify(docs, spark.conf.get(TOKEN_DIR, None))


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_to_weights),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing each result as Parquet.

    A stage's intermediate tables are deleted as soon as its result is written.
    """
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        result_dir = scratch_folder(spark)
        with nullcontext() if stage is write_tokens else scratch_scope():
            docs = write_table(stage(spark, docs, sf_dir), result_dir, mode="append")
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and print the document and token counts."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data-dir", required=True, help="holds documents, labels and benchmark"
    )
    parser.add_argument(
        "--token-dir", required=True, help="a new folder for the token files"
    )
    args = parser.parse_args(argv)
    spark = build_session(settings={TOKEN_DIR: args.token_dir})
    run(spark, args.data_dir).selectExpr(
        "count(*) documents", "sum(n_tokens) tokens"
    ).show()


if __name__ == "__main__":
    main()
