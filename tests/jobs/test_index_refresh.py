import json

import pytest

from siftyard.jobs.text_indexing import (
    PRODUCT_FIELDS,
    run_index_build,
    run_index_refresh,
)
from siftyard.operators import stored_index
from siftyard.operators.stored_index import StoredIndex
from siftyard.sources.versions import read_current, write_version
from tests.support import assert_rows, make_table

FIRST_CHANGES = [
    *({"update": {"_id": 1}}, {"name": "Black tea", "description": None}),
    *({"delete": {"_id": 2}}, {}),
    *({"create": {"_id": 9}}, {"name": "Rye bread", "tags": ["Baked", "Rye"]}),
]
LATER_CHANGES = [{"index": {"_id": 9}}, {"description": "tea cake"}]


@pytest.fixture
def refresh(spark, tmp_path):
    """Index a small catalogue and return a function that refreshes the index from one bulk file."""
    fields = dict(
        name="Green tea", description="Tea, green tea", tags=["Hot Drink"], seq_no=0
    )
    df = make_table(
        spark, "products", *(fields | {"product_id": key} for key in (1, 2, 3))
    )
    run_index_build(
        write_version(df.coalesce(1), f"{tmp_path}/table"), f"{tmp_path}/index"
    )

    def apply_changes(batch_name, lines):
        (tmp_path / batch_name).mkdir(exist_ok=True)
        (tmp_path / batch_name / "a.json").write_text("\n".join(map(json.dumps, lines)))
        paths = (
            f"{tmp_path}/{subdir}" for subdir in (batch_name, "table", "bad", "index")
        )
        return run_index_refresh(spark, *paths)

    return apply_changes


def assert_matches_rebuilt_index(index, tmp_path):
    rebuilt = run_index_build(
        read_current(index.spark, f"{tmp_path}/table"), f"{tmp_path}/anew"
    )
    assert_rows(index.all_postings(), rebuilt.all_postings().collect())
    assert index.sizes() == rebuilt.sizes()


def test_refresh_reindexes_only_changed_products(refresh, tmp_path, monkeypatch):
    reindexed_ids = []
    original_entries = stored_index._entries

    def spy_entries(corpus):
        reindexed_ids.append(sorted(row.product_id for row in corpus.rows.collect()))
        return original_entries(corpus)

    monkeypatch.setattr(stored_index, "_entries", spy_entries)
    refresh("first", FIRST_CHANGES)
    index = refresh("later", LATER_CHANGES)
    assert reindexed_ids == [[1, 9], [9]]
    assert_matches_rebuilt_index(index, tmp_path)


def test_interrupted_refresh_leaves_index_readable_and_can_be_retried(
    spark, refresh, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(stored_index, "mark_complete", raise_interrupted)
        refresh("first", FIRST_CHANGES)
    previous_index = StoredIndex.open(
        spark, f"{tmp_path}/index", "product_id", PRODUCT_FIELDS
    )
    assert_rows(previous_index.lengths("name"), [(1, 2), (2, 2), (3, 2)])
    assert_matches_rebuilt_index(refresh("first", FIRST_CHANGES), tmp_path)
