import pytest

from siftyard import cli
from siftyard.sources.csv_files import write_csv
from siftyard.sources.tables import read_table
from siftyard.sources.versions import read_current
from siftyard.streaming.topics import FolderTopic
from tests.support import assert_rows, publish_payloads, make_table


def run(command):
    cli.main(command.split())


@pytest.mark.parametrize("command", ["query", *cli.get_commands()])
def test_every_command_prints_help(capsys, command):
    with pytest.raises(SystemExit, match="0"):
        run(f"{command} --help")
    assert f"usage: siftyard {command}" in capsys.readouterr().out


def test_report_suite_builds_reports_from_csv(spark, tiny_sample_dir, tmp_path):
    salaried_df = read_table(spark, tiny_sample_dir, "employee_records").filter(
        "salary IS NOT NULL"
    )
    write_csv(salaried_df.limit(300), f"{tmp_path}/csv")
    run(
        f"report-suite --input-dir {tmp_path}/csv --output-dir {tmp_path}/reports"
        f" --as-of 2025-01-01 --no-multiline --result-dir {tmp_path}/result"
    )
    headcounts_df = spark.read.parquet(f"{tmp_path}/result").filter(
        "report != 'top_performers'"
    )
    assert_rows(
        headcounts_df.groupBy("report").sum("headcount").drop("report"), [(300,)] * 4
    )


def test_running_analysis_aggregates_published_envelopes(spark, tmp_path):
    employees_df = make_table(spark, "employee_records", *[{"record_id": "r"}] * 1_500)
    employees_df.write.parquet(f"{tmp_path}/employees")
    run(f"envelope-publish --employees {tmp_path}/employees --sink {tmp_path}/topic")
    run(
        f"running-analysis --source {tmp_path}/topic --analysis status_distribution"
        f" --output-dir {tmp_path}/totals --checkpoint-dir {tmp_path}/checkpoint"
    )
    assert_rows(read_current(spark, f"{tmp_path}/totals").groupBy().sum(), [(1_500,)])


def test_fuzzy_search_tolerates_typos(spark, tmp_path):
    products = (
        {"product_id": product_id, "name": name}
        for product_id, name in enumerate(["Mint", "Tint", "Tea"])
    )
    make_table(spark, "products", *products).write.parquet(f"{tmp_path}/products")
    run(
        f"fuzzy-search --products {tmp_path}/products --text mint --result-dir {tmp_path}/hits"
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/hits").drop("score"), [(1, 0, 0), (2, 1, 1)]
    )


def test_index_search_matches_table_search(spark, tmp_path):
    names = ["Green tea", "Tea, green", "green mint tea", "coffee"]
    products = (
        {"product_id": product_id, "name": name}
        for product_id, name in enumerate(names)
    )
    make_table(spark, "products", *products).write.parquet(f"{tmp_path}/products")
    run(f"index-build --products {tmp_path}/products --index-dir {tmp_path}/index")
    search_args = "--text green-tea --fields name tags --boosts 2 --slop 1 --offset 1 --result-dir"
    run(f"product-search --products {tmp_path}/products {search_args} {tmp_path}/a")
    run(f"index-search --index-dir {tmp_path}/index {search_args} {tmp_path}/b")
    table_hits_df, index_hits_df = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in "ab"
    )
    assert_rows(table_hits_df.drop("score"), [(2, 2, 2)])
    assert_rows(index_hits_df, table_hits_df.collect())


def test_index_supports_boolean_clauses_filters_and_facets(spark, tmp_path):
    product_rows = [
        ("Tea", ["hot"], 2),
        ("tea", ["cold"], 3),
        ("Tea cake", ["hot"], 4),
        ("tea", [], 9),
    ]
    products = (
        dict(product_id=k, name=n, tags=t, price=p)
        for k, (n, t, p) in enumerate(product_rows)
    )
    make_table(spark, "products", *products).write.parquet(f"{tmp_path}/products")
    common_args = f"--products {tmp_path}/products --index-dir {tmp_path}/index"
    run(f"index-build {common_args}")
    run(
        f"index-facets {common_args} --must name=tea --must-not tags.keyword=cold --where price<5"
        f" --facets tags --measure price --size 1 --result-dir {tmp_path}/page"
    )
    page_df = spark.read.parquet(f"{tmp_path}/page")
    assert_rows(
        page_df.select("section", "product_id", "tags", "doc_count", "sum_price"),
        [("hit", 0, None, 2, None), ("tags", None, "hot", 2, 6)],
    )


def test_text_analyzer_is_configured_from_cli_options(spark, tmp_path):
    product = {"product_id": 1, "description": "<p>Sautéed and roasting</p>"}
    make_table(spark, "products", product).write.parquet(f"{tmp_path}/products")
    run(
        f"description-reindex --products {tmp_path}/products --index-dir {tmp_path}/index"
        f" --strip-html --steps lowercase stop fold stem --result-dir {tmp_path}/terms"
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/terms"), [("saute", 1, 1), ("roast", 1, 1)]
    )


def test_streaming_command_accepts_topics_and_model_loader(spark, tmp_path):
    # The query is synthetic test data.
    publish_payloads(spark, FolderTopic(f"{tmp_path}/in", "queries"), {1: "Which tea?"})
    run(
        f"query-responder --source {tmp_path}/in#queries --sink {tmp_path}/out"
        f" --outcomes-dir {tmp_path}/outcomes --checkpoint-dir {tmp_path}/checkpoint"
        " --load-model siftyard.models.stand_ins:load_text_stand_in"
    )
    assert (
        "Query: Which tea?"
        in FolderTopic(f"{tmp_path}/out").read(spark).first().payload
    )


def test_query_command_prints_results(spark, tiny_sample_dir, capsys):
    run(f"query order_amount_metrics --data-dir {tiny_sample_dir}")
    assert "expensive" in capsys.readouterr().out
