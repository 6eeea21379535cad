"""Apportionment seat by seat, and the promises of a mix."""

import random
from collections import defaultdict

import pytest

from convoy.llm import source_mix as sm


def test_highest_quotients_win(spark):
    rng = random.Random(2)
    rows = [(g, i, rng.choice([0, 1, 1, 5, rng.randrange(5000)]), [0, 1, 7, 100, 999][g]) for g in range(5) for i in range(12)]
    got = {(r.g, r.i): r.won for r in sm.apportioned(
        spark.createDataFrame(rows, "g int, i int, votes long, seats long"), ["g"], "i", "votes", "seats").collect()}
    for g in range(5):
        won = defaultdict(int)
        own = [(i, v) for x, i, v, _ in rows if x == g]
        for _ in range(rows[g * 12][3]):
            i, _ = max(own, key=lambda c: (c[1] / (2 * won[c[0]] + 1), -c[0]))
            won[i] += 1
        assert {i: got[g, i] for i, _ in own} == {i: won[i] for i, _ in own}


def filled(sizes, weights):
    """Targets by resharing what is above the limit until nothing is."""
    left, open_, target = 1.5 * sum(sizes), set(range(len(sizes))), [0.0] * len(sizes)
    while open_ and left > 1e-9:
        level = left / sum(weights[i] for i in open_)
        for i in open_:
            target[i] += level * weights[i]
        left = sum(max(0, target[i] - 2 * sizes[i]) for i in open_)
        target = [min(t, 2 * s) for t, s in zip(target, sizes)]
        open_ = {i for i in open_ if target[i] < 2 * sizes[i]}
    return target


def test_targets_equal_resharing(spark):
    rng = random.Random(3)
    for sizes in ([100 + i for i in range(21)], [0, 5, 900], [7], [0, 0], [rng.randrange(10**6) for _ in range(40)]):
        rows = spark.createDataFrame([(f"s{i:03}", n) for i, n in enumerate(sizes)], "source string, source_size long")
        got = [r.target for r in sm.source_targets(rows, (5, 2, 1), 1.5, 2).orderBy("source").collect()]
        assert got == pytest.approx(filled(sizes, [(5, 2, 1)[i % 3] for i in range(len(sizes))]))


def test_mix_meets_its_targets(spark):
    rng = random.Random(4)
    names = ["a", "b", "é", "z", None, "B", "empty"]
    rows = [(rng.randrange(900), "w " * rng.randrange(90) if s != "empty" else rng.choice([None, " \n"]), s, 1)
            for s in names for _ in range(rng.choice([3, 40, 400]))]
    rows += rows[:5] + [(None, "one two", "a", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, taken int")
    got = sm.mix_sources(docs, shard_docs=64).collect()
    assert len(got) == len(rows)
    sizes = defaultdict(int)
    for _, text, s, _ in rows:
        sizes[s] += len((text or "").split())
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    want = dict(zip([sizes[s] for s in order], filled([sizes[s] for s in order], [(5, 2, 1)[i % 3] for i in range(len(order))])))
    taken = defaultdict(int)
    for r in got:
        assert 0 <= r.taken <= 2 * r.size
        assert r.target == pytest.approx(want[r.source_size])
        taken[r.source_size] += r.taken
    assert all(abs(taken[s] - want[s]) <= 64 * 8 for s in want)
    again = sm.mix_sources(docs.repartition(7), shard_docs=64).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))
    assert sm.mix_sources(docs.limit(0)).count() == 0
