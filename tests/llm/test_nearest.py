"""Top inner products against all pairs."""

import random

import pytest
from pyspark.sql import functions as F

from convoy.llm import nearest


@pytest.mark.parametrize("scale", [3, 60, 100_000])
def test_equals_all_pairs(spark, scale):
    rng = random.Random(scale)
    rows = [(i, [rng.randint(-scale, scale) for _ in range(6)], "x") for i in range(300)]
    rows += [(rows[0][0], rows[0][1], "again"), (400, rows[5][1], None), (500, None, "no"), (501, [1, None, 2, 3, 4, 5], ""), (None, rows[7][1], "")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<int>, score string")
    got = nearest.top_inner_products(table, F.col("vec_id") % 20 == 0, k=7, query_block=5, candidate_block=64)
    whole = [r for r in rows if r[0] is not None and r[1] and None not in r[1]]
    want = []
    for q in {r[0]: r for r in whole if r[0] % 20 == 0 and r[0]}.values():
        best = sorted((-sum(a * b for a, b in zip(q[1], r[1])), r[0]) for r in whole if r[0] != q[0])[:7]
        want += [(q[0], n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert sorted(tuple(r) for r in got.collect() if r.query_id) == sorted(want)


def test_few_or_no_rows(spark):
    table = spark.createDataFrame([(0, [1, 2]), (1, [3, 4]), (2, [0, 0])], "vec_id long, embedding array<int>")
    got = nearest.top_inner_products(table, F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 11), (0, 2, 2, 0)]
    assert nearest.top_inner_products(table.limit(0), F.lit(True)).count() == 0
