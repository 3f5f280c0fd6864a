import json

import pytest

from siftyard.jobs import catalogue_changes as changes
from siftyard.sources.tables import SCHEMAS, as_struct_type, read_table
from siftyard.sources.versions import read_current, write_version
from tests.brute_force import catalogue_after_bulk_load
from tests.support import assert_rows, fetch_sql_rows, make_table


@pytest.fixture
def products(spark):
    stock_by_id = {1: 2, 2: 0, 3: -1, 4: None}
    rows = (
        dict(
            product_id=key, name=f"p{key}", in_stock=stock, is_active=key > 1, seq_no=0
        )
        for key, stock in stock_by_id.items()
    )
    return make_table(spark, "products", *rows)


@pytest.fixture
def orders(spark):
    lines = [
        {"product_id": key, "quantity": 2} for key in (1, 1, 1, 2, 3, 4, 9, 9, None)
    ]
    return make_table(
        spark, "shop_orders", {"status": "returned", "lines": [*lines, None]}, {}
    )


def read_stock(spark, table_path):
    return dict(
        read_current(spark, str(table_path)).select("name", "in_stock").collect()
    )


def test_bulk_load_matches_sequential_replay(spark, data_dir, tmp_path):
    lines = sorted(fetch_sql_rows(data_dir, "FROM bulk_lines"))
    (tmp_path / "bulk").mkdir()
    for file_name, _, line in lines:
        with (tmp_path / "bulk" / file_name).open("a", encoding="utf-8") as file:
            file.write(line.replace("\n", "\t") + "\n")
    write_version(read_table(spark, data_dir, "products"), f"{tmp_path}/table")
    report = changes.run_bulk_load(
        spark, *(f"{tmp_path}/{n}" for n in ("bulk", "table", "bad"))
    )
    columns = ["product_id", "name", "price", "in_stock", "tags"]
    initial_rows = fetch_sql_rows(
        data_dir, f"SELECT {', '.join(columns)} FROM products"
    )
    assert_rows(
        report.catalogue.select(columns), catalogue_after_bulk_load(initial_rows, lines)
    )


def test_bulk_load_reports_failed_actions(spark, products, tmp_path):
    lines = [
        *(
            {"update": {"_id": "1"}},
            {"name": None, "price": "mistyped", "is_active": True},
        ),
        *({"create": {"_id": 2}}, {}),
        *({"delete": {"_id": 3}}, {}),
        *({"update": {"_id": 3}}, {}),
        *({"delete": {"_id": 4, "_index": "other"}}, {}),
        *({"upsert": {"_id": 4}}, {}),
        *({"index": {"_id": 2**40}}, {"name": "new"}),
        {"delete": {"_id": 4}},
    ]
    (tmp_path / "bulk").mkdir()
    (tmp_path / "bulk/a.json").write_text("\n\n".join(map(json.dumps, lines)))
    products.write.parquet(f"{tmp_path}/table")
    report = changes.run_bulk_load(
        spark, *(f"{tmp_path}/{n}" for n in ("bulk", "table", "bad"))
    )
    assert report.counts == {"succeeded": 3, "failed": 4}
    assert_rows(
        report.catalogue.select("product_id", "name", "in_stock", "seq_no"),
        [(1, None, 2, 1), (2, "p2", 0, 0), (4, "p4", None, 0), (2**40, "new", None, 0)],
    )
    reasons = {5: "already_exists", 13: "missing", 21: "bad_action", 29: "unpaired"}
    assert_rows(
        read_current(spark, f"{tmp_path}/bad").select("line_no", "reason"),
        reasons.items(),
    )


def test_stale_updates_are_written_to_conflict_table(spark, products, tmp_path):
    lines = []
    for seq_no, stock in ((0, 10), (0, 20), (1, 30), (5, 40)):
        lines += [{"update": {"_id": 1, "if_seq_no": seq_no}}, {"in_stock": stock}]
    rows = (
        dict(file_name="a", line_no=n, line=json.dumps(line))
        for n, line in enumerate(lines, 1)
    )
    changes.run_versioned_updates(
        products,
        make_table(spark, "bulk_lines", *rows),
        f"{tmp_path}/table",
        f"{tmp_path}/stale",
    )
    updated_df = read_current(spark, f"{tmp_path}/table").filter("seq_no > 0")
    assert_rows(updated_df.select("name", "in_stock", "seq_no"), [("p1", 30, 2)])
    assert_rows(
        read_current(spark, f"{tmp_path}/stale").select("line_no"), [(3,), (7,)]
    )


@pytest.mark.parametrize(
    "job, stock",
    [
        (changes.run_stock_subtraction, dict(p1=-4, p2=-2, p3=-3, p4=None)),
        (changes.run_guarded_decrement, dict(p1=0, p2=0, p4=None)),
        (changes.run_return_upserts, dict(p1=5, p2=1, p3=0, p4=None, Blender=6)),
    ],
)
def test_stock_jobs_write_full_catalogue(spark, products, orders, tmp_path, job, stock):
    job(
        products.withColumn("in_stock", products.in_stock.cast("int")),
        orders,
        str(tmp_path),
    )
    assert read_stock(spark, tmp_path) == stock
    assert read_current(spark, str(tmp_path)).schema == as_struct_type(
        SCHEMAS["products"]
    )
    assert_rows(read_current(spark, str(tmp_path)).select("seq_no").distinct(), [(0,)])


@pytest.mark.parametrize(
    "job, versions",
    [
        (changes.run_stock_subtraction, {1: 3, 2: 1, 3: 1, 4: 1}),
        (changes.run_guarded_decrement, {1: 2, 2: 0, 4: 0}),
        (changes.run_return_upserts, {1: 3, 2: 1, 3: 1, 4: 1, 9: 1}),
    ],
)
def test_stock_jobs_can_advance_versions(
    spark, products, orders, tmp_path, job, versions
):
    job(products, orders, str(tmp_path), advance_versions=True)
    assert_rows(
        read_current(spark, str(tmp_path)).select("product_id", "seq_no"),
        versions.items(),
    )


def test_stale_update_conflicts_after_stock_change(spark, products, orders, tmp_path):
    lines = []
    for key, seq_no, stock in ((1, 0, 10), (1, 2, 20), (2, 0, None), (3, 0, 30)):
        lines += [{"update": {"_id": key, "if_seq_no": seq_no}}, {"in_stock": stock}]
    rows = (
        dict(file_name="a", line_no=n, line=json.dumps(x))
        for n, x in enumerate(lines, 1)
    )
    paths = f"{tmp_path}/table", f"{tmp_path}/stale"
    assert_rows(
        changes.run_stock_upkeep(
            products, orders, make_table(spark, "bulk_lines", *rows), *paths
        ),
        [
            (1, False, 2, 1, 1, 20, 3),
            (2, False, 0, 1, 0, None, 1),
            (3, True, 0, 0, 0, None, None),
            (4, False, 0, 0, 0, None, 0),
        ],
    )
    assert_rows(read_current(spark, paths[1]).select("line_no"), [(1,)])


def test_stock_can_exceed_int32_range(spark, orders, tmp_path):
    df = make_table(
        spark, "products", dict(product_id=1, name="p1", in_stock=2**31 - 1, seq_no=0)
    )
    changes.run_return_upserts(df, orders, str(tmp_path))
    assert read_stock(spark, tmp_path)["p1"] == 2**31 + 2


def test_malformed_action_line_does_not_delete_products(spark, products, tmp_path):
    (tmp_path / "bulk").mkdir()
    # The action line is intentionally malformed JSON.
    (tmp_path / "bulk/a.json").write_text('{"delete":{"_id":1}}],"tags":["a"\n{}')
    products.write.parquet(f"{tmp_path}/table")
    report = changes.run_bulk_load(
        spark, *(f"{tmp_path}/{n}" for n in ("bulk", "table", "bad"))
    )
    assert (report.counts, report.catalogue.count()) == (
        {"succeeded": 0, "failed": 1},
        4,
    )


def test_clearance_reports_deleted_and_updated_counts(spark, products, tmp_path):
    assert changes.run_clearance(products, str(tmp_path)).counts == {
        "deleted": 1,
        "updated": 3,
    }
    assert read_stock(spark, tmp_path) == dict(p2=-1, p3=-2, p4=None)


def test_jobs_can_run_sequentially_on_same_table(spark, products, orders, tmp_path):
    table_path = f"{tmp_path}/table"
    products.write.parquet(table_path)
    for job in (changes.run_stock_subtraction, changes.run_sales_patch):
        job(read_current(spark, table_path), orders, table_path)
    (tmp_path / "bulk").mkdir()
    (tmp_path / "bulk/a.json").write_text('{"update": {"_id": 4}}\n{"in_stock": 7}')
    report = changes.run_bulk_load(
        spark, f"{tmp_path}/bulk", table_path, f"{tmp_path}/bad"
    )
    assert read_stock(spark, table_path) == dict(p1=-4, p2=-2, p3=-3, p4=7)
    assert report.catalogue.dtypes == [*products.dtypes, ("last_sold", "timestamp")]
