"""Change points of a series: where its level shifts for good."""

from __future__ import annotations

import numpy as np

LEAST_RUN = 3
PENALTY_FACTOR = 3.0


def level_runs(values: np.ndarray, least: int = LEAST_RUN) -> np.ndarray:
    """First positions of the runs that best describe ``values`` by one level each.

    Minimises the squared deviations from the runs' means plus a penalty for each
    further run: ``3 ln(n) v``, where v is half the mean squared difference
    between neighbours, so that noise alone rarely pays for a run. Runs have at least
    ``least`` values. Prefix sums give the cost of any run at once, and each
    position looks back over all possible starts of its run. Equal totals go to fewer runs.
    """
    n = len(values)
    if n < 2 * least:
        return np.zeros(min(n, 1), np.int64)
    values = np.asarray(values, float) - values[0]
    penalty = PENALTY_FACTOR * np.log(n) * (np.diff(values) ** 2).mean() / 2
    sums, squares = (np.concatenate([[0], np.cumsum(x)]) for x in (values, values ** 2))
    slack = 1e-12 * squares[-1]
    total, runs, start = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64), np.zeros(n + 1, np.int64)
    total[0] = -penalty
    for stop in range(least, n + 1):
        first = np.arange(stop - least + 1)
        deviations = squares[stop] - squares[first] - (sums[stop] - sums[first]) ** 2 / (stop - first)
        cost = total[first] + np.maximum(deviations, 0) + penalty
        best = np.flatnonzero(cost <= cost.min() + slack)
        best = best[runs[best].argmin()]
        total[stop], runs[stop], start[stop] = cost[best], runs[best] + 1, best
    found = [start[n]]
    while found[-1]:
        found.append(start[found[-1]])
    return np.array(found[::-1])
