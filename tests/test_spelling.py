"""Alike names against a comparison of every two names."""

import random
import re

from convoy.operators.spelling import pairs_within
from convoy.plans import org_graph
from convoy.settings import DEFAULT_GROUPS


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            above, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, above + (x != y))
    return row[-1]


def test_pairs_within(spark):
    rng = random.Random(4)
    texts = sorted({"".join(rng.choices("ab é😀", k=rng.randrange(0, 8))) for _ in range(400)} | {"x" * 300, "x" * 299 + "y", "x" * 301})
    df = spark.createDataFrame([(t,) for t in texts], "name string")
    for edits in (1, 2):
        got = [tuple(r) for r in pairs_within(df, "name", edits).collect()]
        expected = {(a, b): d for a in texts for b in texts if a.encode() < b.encode() and abs(len(a) - len(b)) <= edits and (d := distance(a, b)) <= edits}
        assert len(got) == len(expected) and {(a, b): d for a, b, d in got} == expected


def test_alike_tag_names(spark, sf001, odd_dir):
    for data in (sf001, odd_dir):
        names = [r.name for r in spark.read.parquet(f"{data}/org_tags.parquet").collect() if r.name is not None]
        plain = {n: n.strip().lower() for n in names}
        digits = {n: re.sub("[^0-9]", "", n) for n in plain}
        expected = sorted((a, b, names.count(a), names.count(b), d, a in DEFAULT_GROUPS or b in DEFAULT_GROUPS)
                          for a in plain for b in plain if a.encode() < b.encode() and digits[a] == digits[b]
                          and abs(len(plain[a]) - len(plain[b])) < 3 and (d := distance(plain[a], plain[b])) <= 2)
        assert expected and sorted(map(tuple, org_graph.alike_tag_names(spark, data).collect())) == expected
