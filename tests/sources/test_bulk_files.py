import gzip
import random
from itertools import zip_longest

import pytest

from siftyard.plans.scratch import materialize
from siftyard.session import configured
from siftyard.sources import bulk_files
from siftyard.sources.bulk_files import parse_bulk_lines, read_bulk_files
from siftyard.sources.tables import SCHEMAS
from tests.support import assert_rows


def assert_pairs(spark, input_dir, files):
    expected = []
    for name, lines in files.items():
        nonblank_lines = [(n, line) for n, line in enumerate(lines, 1) if line]
        pairs = zip_longest(
            nonblank_lines[::2], nonblank_lines[1::2], fillvalue=(None, None)
        )
        expected += [
            (name, *numbered_action, document)
            for numbered_action, (_, document) in pairs
        ]
    result_df = read_bulk_files(spark, str(input_dir), "products")
    assert_rows(
        result_df.select("file_name", "line_no", "action", "document"), expected
    )


def test_lines_are_numbered_across_splits_and_part_files(spark, configure, tmp_path):
    files = {
        "a b+%.json": [f"line {n}" * (n % 3) for n in range(500)],
        "parts": ["x", "", "y"],
    }
    (tmp_path / "a b+%.json").write_text("\r\n".join(files["a b+%.json"]))
    (tmp_path / "parts").mkdir()
    (tmp_path / "parts/1.json").write_text("x\n\n")
    (tmp_path / "parts/2.json.gz").write_bytes(gzip.compress(b"y"))
    configure("spark.sql.files.maxPartitionBytes", "400")
    assert_pairs(spark, tmp_path, files)


def test_lines_are_materialized_once_with_stable_numbers_as_parallelism_grows(
    spark, configure, tmp_path, monkeypatch
):
    files = {"a.json": [f"line {n}" for n in range(900)]}
    materialized_columns = []
    (tmp_path / "a.json").write_text("\n".join(files["a.json"]))
    configure("spark.sql.files.openCostInBytes", "1")

    def materialize_with_increasing_parallelism(df):
        materialized_columns.append(df.columns)
        with configured(
            spark, "spark.sql.leafNodeDefaultParallelism", 3 * len(materialized_columns)
        ):
            return materialize(df)

    monkeypatch.setattr(
        bulk_files, "materialize", materialize_with_increasing_parallelism
    )
    assert_pairs(spark, tmp_path, files)
    assert (
        sum(
            not {"line", "document"}.isdisjoint(columns)
            for columns in materialized_columns
        )
        == 1
    )
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None


@pytest.mark.parametrize("block", [1, 5, 1_000])
def test_line_pairing_is_independent_of_block_boundaries(spark, monkeypatch, block):
    monkeypatch.setattr(bulk_files, "LINES_PER_BLOCK", block)
    rng, rows, expected = random.Random(3), [], []
    for name in "abc":
        lines = {
            n: rng.choice(["", " \t", f"{name}{n}", f"{name}{n}"]) for n in range(1, 60)
        }
        rows += [(name, *line) for line in lines.items()]
        nonblank_line_nos = [n for n in lines if lines[n].strip()]
        for action_no, (action_line_no, doc_line_no) in enumerate(
            zip_longest(nonblank_line_nos[::2], nonblank_line_nos[1::2]), 1
        ):
            expected.append(
                (
                    name,
                    action_line_no,
                    action_no,
                    lines[action_line_no],
                    lines.get(doc_line_no),
                )
            )
    parsed_df = parse_bulk_lines(
        spark.createDataFrame(rows, SCHEMAS["bulk_lines"]), "products"
    )
    assert_rows(
        parsed_df.select("file_name", "line_no", "action_no", "action", "document"),
        expected,
    )


def test_parse_bulk_lines_validates_actions(spark):
    # The invalid lines are deliberately malformed for this test.
    valid_actions = {
        '{"update": {"_id": "007", "if_seq_no": 2, "more": 1}}': (
            "update",
            "products",
            7,
            2,
        ),
        '{"delete": {"_id": -1, "_index": "x", "if_seq_no": "2"}}': (
            "delete",
            "x",
            -1,
            None,
        ),
    }
    invalid_actions = [
        '{"index": {"_id": 1}, "x": null}',
        '{"Index": {"_id": 1}}',
        '{"index": 1}',
        "{}",
        "[]",
    ]
    invalid_actions += [
        f'{{"index": {{"_id": {doc_id}}}}}'
        for doc_id in ("1.5", '"-1"', "null", "true", 2**63)
    ]
    lines = [
        line for action in (*valid_actions, *invalid_actions) for line in (action, "{}")
    ] + [min(valid_actions), "[]", "{}"]
    rows = [("file", n, line) for n, line in enumerate(lines, 1)]
    parsed_df = parse_bulk_lines(
        spark.createDataFrame(rows, SCHEMAS["bulk_lines"]), "products"
    )
    statuses = ["bad_action"] * len(invalid_actions) + ["bad_document", "unpaired"]
    assert_rows(
        parsed_df.select("status", "op", "target_table", "id", "if_seq_no"),
        [("ok", *fields) for fields in valid_actions.values()]
        + [(s, *[None] * 4) for s in statuses],
    )
