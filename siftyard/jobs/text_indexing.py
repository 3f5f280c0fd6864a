"""Text analysis and indexing jobs for the product catalogue."""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lower

from siftyard.jobs.catalogue_changes import run_bulk_load
from siftyard.operators.analysis import KEYWORD, Analyzer, AnalyzerSettings
from siftyard.operators.corpus import Corpus, Field
from siftyard.operators.stored_index import StoredIndex
from siftyard.operators.vocabulary import stem_vocabulary
from siftyard.plans.scratch import scratch_folder
from siftyard.sources.tables import read_text_table

SYNONYMS_FILE = f"file://{Path(__file__).resolve().with_name('synonyms.txt')}"

PRODUCT_FIELDS = {
    "name": Field("name"),
    "description": Field("description"),
    "tags": Field("tags", many=True),
    "tags.keyword": Field("tags", KEYWORD, many=True),
}

HTML_ANALYZER_SETTINGS = AnalyzerSettings(
    ["lowercase", "stop", "fold"], strip_html=True
)
# Stop word lists are lowercase, so the stop filter removes nothing after uppercasing.
UPPER_CASE_ANALYZER_SETTINGS = AnalyzerSettings(
    ["uppercase", "stop", "fold"], strip_html=True, stop_language="danish"
)
SYNONYM_ANALYZER_SETTINGS = AnalyzerSettings(
    ["lowercase", "synonyms"], synonyms_file=SYNONYMS_FILE
)


def load_product_corpus(spark: SparkSession, data_dir: str) -> Corpus:
    """Load the product catalogue as a corpus with its four searchable fields."""
    return Corpus(
        read_text_table(spark, data_dir, "products"), "product_id", PRODUCT_FIELDS
    )


def build_description_corpus(products: DataFrame, analyzer: Analyzer) -> Corpus:
    """Build a corpus of product descriptions using the given analyzer."""
    return Corpus(
        products, "product_id", {"description": Field("description", analyzer)}
    )


def run_index_build(products: DataFrame, index_dir: str) -> StoredIndex:
    """Write the catalogue's postings and field lengths, replacing any existing index."""
    return StoredIndex.build(Corpus(products, "product_id", PRODUCT_FIELDS), index_dir)


def run_index_refresh(
    spark: SparkSession,
    bulk_dir: str,
    catalogue_dir: str,
    rejects_dir: str,
    index_dir: str,
) -> StoredIndex:
    """Apply bulk files to the catalogue and reindex only the products they reference.

    The index is updated atomically as the last step. If a run fails before then, the previous
    index stays readable and a rerun brings it up to date.
    """
    index = StoredIndex.open(spark, index_dir, "product_id", PRODUCT_FIELDS)
    report = run_bulk_load(spark, bulk_dir, catalogue_dir, rejects_dir)
    return index.refresh(report.catalogue, report.touched, index_dir)


def run_description_reindex(
    products: DataFrame, index_dir: str, chain: AnalyzerSettings
) -> DataFrame:
    """Rebuild the description index with the given analysis chain and return its vocabulary."""
    corpus = build_description_corpus(products, chain.build(products.sparkSession))
    index = StoredIndex.build(corpus, index_dir)
    return (
        index.postings("description")
        .groupBy("term")
        .agg(count("*").alias("doc_freq"), F.sum("tf").alias("total_freq"))
    )


def product_index_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the catalogue's inverted index and return the stored postings."""
    index = run_index_build(
        read_text_table(spark, data_dir, "products"), scratch_folder(spark)
    )
    return index.all_postings().select("product_id", "field", "term", "tf", "positions")


def product_term_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequencies, field statistics and IDF used to score names and descriptions."""
    products = read_text_table(spark, data_dir, "products")
    return Corpus(products, "product_id", ["name", "description"]).term_statistics()


def description_html_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize descriptions with HTML stripping, stop word removal and accent folding."""
    corpus = build_description_corpus(
        read_text_table(spark, data_dir, "products"),
        HTML_ANALYZER_SETTINGS.build(spark),
    )
    return corpus.tokens("description").drop("token")


def description_synonym_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the synonyms file to descriptions and return each term with its source word."""
    analyzer = SYNONYM_ANALYZER_SETTINGS.build(spark)
    corpus = build_description_corpus(
        read_text_table(spark, data_dir, "products"), analyzer
    )
    return (
        corpus.tokens("description")
        .withColumn("source_word", lower("token"))
        .drop("token")
    )


def description_stems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the English stem of every word in the descriptions, with frequency counts."""
    return stem_vocabulary(
        read_text_table(spark, data_dir, "products"), "product_id", "description"
    )
