"""Frequent sequences against counts of every possible pattern."""

import itertools
import random

from convoy.operators.sequences import frequent_sequences
from convoy.plans.trip_timelines import frequent_vehicle_sequences


def patterns_of(items):
    items = [x for x, _ in itertools.groupby(items)]
    return {p for n in range(2, len(items) + 1) for p in itertools.combinations(items, n) if all(a != b for a, b in zip(p, p[1:]))}


def test_equals_every_pattern(spark):
    rng = random.Random(3)
    rows = [(f"d{rng.randint(0, 6)}", [rng.choice("aabcd") for _ in range(rng.randint(0, 10))]) for _ in range(60)]
    want = {}
    for owner, items in rows:
        for p in patterns_of(items):
            want.setdefault(p, []).append(owner)
    got = frequent_sequences(spark.createDataFrame(rows, "owner string, items array<string>"), "items", "owner", 5).collect()
    assert len(got) > 20 and max(len(r.pattern) for r in got) > 3
    assert {tuple(r.pattern): (r.sequences, r.owners) for r in got} == {p: (len(o), len(set(o))) for p, o in want.items() if len(o) >= 5}


def test_vehicle_sequences(spark, odd_dir):
    found = {r.vehicles: r.shifts for r in frequent_vehicle_sequences(spark, odd_dir).collect()}
    assert found
    for vehicles, shifts in found.items():
        shorter = vehicles.rsplit(">", 1)[0]
        assert ">" not in shorter or found[shorter] >= shifts >= 20
