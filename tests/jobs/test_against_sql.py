"""Check each query against the reference SQL statement of the same name, where one exists."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from siftyard.cli import get_queries
from tests.support import assert_matches_sql


def questions_with_sql():
    for name, query in get_queries().items():
        sql_module_name = f"{query.__module__}_sql"
        if find_spec(sql_module_name) and (
            sql := getattr(import_module(sql_module_name), name.upper(), None)
        ):
            yield pytest.param(query, sql, id=name)


@pytest.mark.parametrize("question, sql", list(questions_with_sql()))
def test_query_result_matches_sql(request, spark, configure, sample_dir, question, sql):
    if sample_dir.endswith("odd"):
        request.getfixturevalue("at_scale")
        configure("spark.sql.session.timeZone", "America/St_Johns")
    assert_matches_sql(question(spark, sample_dir), sample_dir, sql)
