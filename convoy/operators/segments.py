"""Lasting level changes in short series."""

from __future__ import annotations

import math

import numpy as np


def level_segments(values: np.ndarray, least: int = 4, penalty: float = 3.0) -> list[int]:
    """Where the segments of the cheapest cut of ``values`` start, 0 first.

    A cut costs ``penalty * s * ln(n)``, ``s`` being half the mean squared
    difference of neighbours; a segment costs its squared deviations from its
    mean and has ``least`` values or more, unless the series is left whole.
    Costs that differ by rounding alone are equal; then fewer segments win,
    then earlier cuts.
    """
    n = len(values)
    if n < 2 * least:
        return [0]
    x = np.asarray(values, np.float64)
    x = x - x.mean()
    per_cut = penalty * float((np.diff(x) ** 2).mean()) / 2 * math.log(n)
    slack = 1e-9 * float((x**2).sum())
    sums, squares = np.r_[0, np.cumsum(x)], np.r_[0, np.cumsum(x**2)]
    best: dict[int, tuple[float, list[int]]] = {}
    for end in range(least, n + 1):
        cost, starts = squares[end] - sums[end] ** 2 / end, [0]
        for cut in range(least, end - least + 1):
            before, cuts = best[cut]
            tried = before + per_cut + squares[end] - squares[cut] - (sums[end] - sums[cut]) ** 2 / (end - cut)
            if tried < cost - slack or tried <= cost + slack and (len(cuts) + 1, [*cuts, cut]) < (len(starts), starts):
                cost, starts = tried, [*cuts, cut]
        best[end] = cost, starts
    return best[n][1]
