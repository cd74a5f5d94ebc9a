"""The distributed exact median against a plain one, on values made up for the test."""

import random
import statistics

import pytest

from barwright.operators.selection import exact_median


@pytest.mark.parametrize("values", [
    [], [None], [100.0], [0.0, 100.0], [None, 1.5, 70.0, 70.0, 99.5], [50.0] * 9 + [1.0] * 9, [20.0, 20.001, 20.002, 20.003],
    [random.Random(1).choice([0.0, 33.3, 100.0, random.Random(i).uniform(0, 100)]) for i in range(500)],
    [random.Random(i).gauss(50, 0.01) for i in range(501)],
])
def test_median(spark, values):
    given = [v for v in values if v is not None]
    got = exact_median(spark.createDataFrame([(v,) for v in values], "score double"), "score", 0.0, 100.0).collect()
    assert [r.median for r in got] == [statistics.median(given) if given else None]
