from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from siftyard.jobs.text_indexing import (
    UPPER_CASE_ANALYZER_SETTINGS,
    run_description_reindex,
    run_index_build,
)
from siftyard.operators import stored_index
from siftyard.operators.analysis import (
    KEYWORD,
    LOWERCASE,
    Analyzer,
    stop_words,
    synonyms,
)
from siftyard.operators.corpus import Corpus, Field
from siftyard.operators.stored_index import StoredIndex
from siftyard.session import ADVISORY_PARTITION_SIZE
from tests.support import assert_rows, get_executed_plan, make_table

FIELDS = {
    "name": Field("name"),
    "text": Field(
        "description", Analyzer([LOWERCASE, stop_words(), synonyms(["tea, chai"])])
    ),
    "tags": Field("tags", many=True),
    "tags.keyword": Field("tags", KEYWORD, many=True),
}


@pytest.fixture
def products(spark):
    """Return synthetic products with duplicate and null IDs, repeated words, blanks and nulls."""
    tea_product = dict(
        product_id=1,
        name="Green tea",
        description="The tea, green tea and more tea",
        tags=["Hot Tea", None, "", "tea", "Hot Tea"],
    )
    return make_table(
        spark,
        "products",
        tea_product,
        tea_product,
        dict(product_id=1, description="tea"),
        dict(name="Rye rye", description="more rye", tags=["Rye"]),
        dict(product_id=2, name="?", description="", tags=[]),
        dict(product_id=3, description="the", tags=[None]),
        dict(product_id=4),
    )


@pytest.fixture
def written(monkeypatch):
    """Capture the postings (``rows``) and advisory partition size (``task_bytes``) on write."""
    captured = SimpleNamespace()
    original_write_table = stored_index.write_table

    def spy_write_table(df, path, **options):
        if path.endswith("/postings"):
            captured.rows, captured.task_bytes = df, df.sparkSession.conf.get(
                ADVISORY_PARTITION_SIZE
            )
        return original_write_table(df, path, **options)

    monkeypatch.setattr(stored_index, "write_table", spy_write_table)
    return captured


def last_shuffle_column_types(df):
    """Return the type of each column in the last shuffle of the physical plan."""
    node = df._jdf.queryExecution().sparkPlan()
    while node.nodeName() != "Exchange":
        node = node.children().head()
    return {
        f.name: f.dataType.simpleString()
        for f in StructType.fromDDL(node.schema().toDDL())
    }


def test_reindex_shuffles_postings_once_without_derived_columns(
    products, written, tmp_path
):
    run_description_reindex(products, str(tmp_path), UPPER_CASE_ANALYZER_SETTINGS)
    assert get_executed_plan(written.rows).count("Exchange") == 1
    assert not last_shuffle_column_types(written.rows).keys() & {"tf", "positions"}


def test_term_is_only_string_column_in_postings_shuffle(products, written, tmp_path):
    run_index_build(products, str(tmp_path))
    column_types = last_shuffle_column_types(written.rows)
    assert [name for name in column_types if column_types[name] == "string"] == ["term"]


def test_advisory_partition_size_is_reduced_only_during_postings_sort(
    spark, configure, products, written, tmp_path
):
    configure(ADVISORY_PARTITION_SIZE, "3m")
    run_description_reindex(products, str(tmp_path), UPPER_CASE_ANALYZER_SETTINGS)
    assert (written.task_bytes, spark.conf.get(ADVISORY_PARTITION_SIZE)) == (
        str(2 << 20),
        "3m",
    )


def test_reindex_counts_rows_with_duplicate_or_null_ids(products, tmp_path):
    expected = [
        ("THE", 3, 3),
        ("TEA", 3, 7),
        ("GREEN", 2, 2),
        ("AND", 2, 2),
        ("MORE", 3, 3),
    ]
    vocabulary_df = run_description_reindex(
        products, str(tmp_path), UPPER_CASE_ANALYZER_SETTINGS
    )
    assert_rows(vocabulary_df, [*expected, ("RYE", 1, 1)])


@pytest.mark.parametrize("condition", ["product_id IN (2, 4)", "false"])
def test_reindex_without_tokens_returns_empty_vocabulary(products, tmp_path, condition):
    df = products.filter(condition)
    assert_rows(
        run_description_reindex(df, str(tmp_path), UPPER_CASE_ANALYZER_SETTINGS), []
    )


def test_stored_postings_match_corpus_for_edge_case_rows(products, tmp_path):
    corpus = Corpus(products, "product_id", FIELDS)
    index = StoredIndex.build(corpus, str(tmp_path))
    for name in FIELDS:
        entries_df = corpus.entries(name)
        expected = entries_df.collect()
        stored_df = index.postings_of({name: {row.term for row in expected}}).drop(
            "field", "bucket"
        )
        assert stored_df.dtypes == entries_df.dtypes
        assert_rows(stored_df, expected)
        assert_rows(
            index.lengths(name), [(r.product_id, r.length) for r in expected if r.opens]
        )


def test_each_postings_file_is_sorted_by_term(spark, tmp_path):
    df = spark.range(100).selectExpr(
        "id", "md5(string(id)) AS title", "sha(string(id)) AS body"
    )
    StoredIndex.build(Corpus(df, "id", ["title", "body"]), str(tmp_path))
    files = tmp_path.glob("*/postings/field=*/bucket=*/*.parquet")
    terms_per_file = [pq.ParquetFile(path).read()["term"].to_pylist() for path in files]
    assert any(len(set(terms)) > 1 for terms in terms_per_file)
    assert all(terms == sorted(terms) for terms in terms_per_file)
