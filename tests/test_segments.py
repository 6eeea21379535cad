"""Level changes against every possible cut."""

import itertools
import math

import numpy as np

from convoy.operators.segments import level_segments


def cheapest(values, least=4):
    n, found = len(values), []
    s = sum((a - b) ** 2 for a, b in zip(values, values[1:])) / (n - 1) / 2 if n > 1 else 0
    for cuts in range(max(n // least, 1)):
        for at in itertools.combinations(range(1, n), cuts):
            bounds = [0, *at, n]
            if not at or min(b - a for a, b in zip(bounds, bounds[1:])) >= least:
                parts = [np.array(values[a:b]) for a, b in zip(bounds, bounds[1:])]
                cost = sum(((p - p.mean()) ** 2).sum() for p in parts) + cuts * 3 * s * math.log(n)
                found.append((round(cost, 7), cuts, bounds[:-1]))
    return min(found)[2]


def test_equals_every_cut():
    rng = np.random.default_rng(7)
    for n in [*range(1, 18)] * 3:
        values = (rng.integers(0, 4, n) + 6 * (np.arange(n) > rng.integers(1, n + 1)) + 5 * (np.arange(n) > rng.integers(1, n + 1))).tolist()
        assert level_segments(np.array(values, float)) == cheapest(values), values
    assert level_segments(np.full(20, 88.1)) == [0]
    assert level_segments(np.array([1.0] * 5 + [2.0] * 5)) == [0, 5]
