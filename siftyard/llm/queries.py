"""Predefined reports, each applying one operator to the ``documents`` table of a data directory."""

import os
from collections.abc import Sequence
from itertools import cycle
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    transform,
    translate,
)

from siftyard.llm import pii, secret_scan
from siftyard.llm.decontamination import find_contamination
from siftyard.llm.exact_dedup import find_exact_duplicates
from siftyard.llm.flow import Source
from siftyard.llm.frames import bytes_column, text_column
from siftyard.llm.language_id import identify_languages, train_language_model
from siftyard.llm.mixing import Weights, mix_sources
from siftyard.llm.simhash import find_near_duplicates
from siftyard.llm.suffix_dedup import remove_repeated_passages
from siftyard.llm.token_files import read_token_files, write_token_files
from siftyard.llm.toxicity import score_toxicity, train_toxicity
from siftyard.plans.scratch import scratch_folder
from siftyard.plans.sizes import repartition_if_small
from siftyard.sources.tables import table_path

TOKENIZER_NAME, END_ID = "byte_bpe_50k.json", 2

_BATCH_BYTES_OPTION = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "7m"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit.

    The JVM and Python each hold several copies of a batch outside the Spark-managed heap.
    """
    spark.conf.set(
        _BATCH_BYTES_OPTION, spark.conf.get(_BATCH_BYTES_OPTION, _BATCH_BYTES)
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning small inputs to use all cores."""
    configure_arrow_batch_size(spark)
    return repartition_if_small(
        spark.read.parquet(table_path(data_dir, "documents")), "doc_id"
    )


def rotating_weights(sources: list[Source]) -> Weights:
    """Assign the weights 5, 2 and 1 to the sources in round-robin order."""
    return dict(zip(sources, cycle([5, 2, 1])))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate group."""
    groups = find_near_duplicates(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a corpus-sized source mix."""
    mix = mix_sources(read_documents(spark, data_dir), rotating_weights)
    source_stats = spark.createDataFrame(
        [(name, size, mix.targets[name]) for name, size in mix.source_sizes.items()],
        "name string, source_size long, target double",
    )
    sampled_words = col("size") * F.size("drawn_for")
    return (
        mix.choices()
        .select("doc_id", "source", "size", sampled_words.alias("taken"))
        .join(broadcast(source_stats), col("source").eqNullSafe(col("name")))
        .select("doc_id", "size", "source_size", "target", "taken", "source")
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id kept from each document's exact-duplicate group, ignoring ASCII case."""
    digest = sha2(translate(text_column("text"), ascii_uppercase, ascii_lowercase), 256)
    docs = read_documents(spark, data_dir).select(
        "doc_id", "text", digest.alias("text_sha256")
    )
    groups = find_exact_duplicates(docs, normalize=bytes.lower)
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's repeated passages of at least 100 bytes and hash the remainder."""
    deduplicated = remove_repeated_passages(
        read_documents(spark, data_dir), min_bytes=100
    )
    n_bytes = length(bytes_column("text")).cast("long")
    return deduplicated.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which ``benchmark`` items each document contains and the matched token count."""
    benchmark = spark.read.parquet(table_path(data_dir, "benchmark"))
    return find_contamination(read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "contaminated",
        F.size("items").cast("long").alias("n_items"),
        "matched_tokens",
        "reparameterized",
        concat_ws(",", col("items").cast("array<string>")).alias("items"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the labels from training."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(0, folds=5)
    labels = spark.read.parquet(table_path(data_dir, "labels")).filter(~held_out)
    scored = score_toxicity(docs, train_toxicity(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def token_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's offset, token count and checksum in the corpus's token files."""
    return tokenize_and_verify(spark.read.parquet(table_path(data_dir, "documents")))


def tokenize_and_verify(
    docs: DataFrame, output_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files, read them back, and return each document's offset, length and CRC-32.

    ``output_dir`` defaults to a scratch directory and ``tokenizer_dir`` to ``$TOKENIZER_DIR``.
    """
    output_dir = output_dir or scratch_folder(docs.sparkSession)
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    write_token_files(docs, output_dir, tokenizer_file, end_id=END_ID)
    tokenized = read_token_files(docs.sparkSession, output_dir, as_bytes=True)
    return tokenized.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the pattern matches."""
    docs = read_documents(spark, data_dir)
    scanned = pii.find_pii(docs, pii.train_pii(docs))
    return _build_span_report(
        scanned, pii.PATTERN_KINDS, F.filter("spans", lambda span: span.by_pattern)
    )


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the pattern matches."""
    scanned = secret_scan.find_secrets(read_documents(spark, data_dir))
    pattern_spans = F.filter(
        "spans", lambda span: span.kind.isin(*secret_scan.PATTERN_KINDS)
    )
    return _build_span_report(scanned, secret_scan.PATTERN_KINDS, pattern_spans)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(2, folds=4)
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    spans = _format_spans(col("spans"), "lang").alias("spans")
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", spans
    )


def _in_fold(fold: int, folds: int) -> Column:
    """Check whether the id string's CRC-32 modulo ``folds`` is ``fold``. Null ids never match."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def _build_span_report(
    scanned: DataFrame, kinds: Sequence[str], pattern_spans: Column
) -> DataFrame:
    def count_spans(kind: str) -> Column:
        return F.size(F.filter(pattern_spans, lambda span: span.kind == kind)).cast(
            "long"
        )

    return scanned.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in kinds),
        sha2(_format_spans(pattern_spans, "kind"), 256).alias("base_sha256"),
        _format_spans(col("spans"), "kind").alias("spans"),
    )


def _format_spans(spans: Column, label: str) -> Column:
    """Format spans as comma-separated ``label:start:end`` entries."""
    entries = transform(
        spans, lambda span: concat_ws(":", span[label], span.start, span.end)
    )
    return concat_ws(",", entries)
