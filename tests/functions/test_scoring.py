import pytest
from pyspark.sql.functions import lit

from siftyard.functions.scoring import dis_max_score, bool_score, demote
from tests.support import evaluate

# Two scores per row: both match, only the first, only the second, neither.
PAIRS = [[2.0, 4.0], [2.0, None], [None, 4.0], [None, None]]


@pytest.mark.parametrize(
    "combine, expected",
    [
        (lambda a, b: bool_score(must=[a, b]), [6, None, None, None]),
        (lambda a, b: bool_score(must=[a], should=[b]), [6, 2, None, None]),
        (lambda a, b: bool_score(should=[a, b]), [6, 2, 4, None]),
        (lambda a, b: bool_score(should=[a, b], filters=[lit(True)]), [6, 2, 4, 0]),
        (
            lambda a, b: bool_score(should=[a, b], minimum_should_match=2),
            [6, None, None, None],
        ),
        (lambda a, b: bool_score(must=[a], must_not=[b > 0]), [None, 2, None, None]),
        (lambda a, b: dis_max_score([a, b]), [4, 2, 4, None]),
        (lambda a, b: dis_max_score([a, b], tie_breaker=0.5), [5, 2, 4, None]),
        (lambda a, b: demote(a, b > 0, 0.25), [0.5, 2, None, None]),
    ],
)
def test_combining_scores(spark, combine, expected):
    assert (
        evaluate(spark, lambda v: combine(v[0], v[1]), PAIRS, "array<double>")
        == expected
    )
