"""Numeric work on one log's series at a time: phases of level values, distances between stretched curves, clock offsets.

A series is one monitor log's values of one metric, so it fits a task.  Time grows with the square of its length,
memory with its length.
"""

from __future__ import annotations

import numpy as np


def level_phases(values: np.ndarray, shortest: int = 30, price: float = 3.0) -> list[tuple[int, int]]:
    """The cheapest split of a series into phases ``(start, end)`` of at least ``shortest`` values each.

    A split costs the squared distance of all values from their phase's mean, and ``price * variance * ln(length)``
    for each phase.  On a tie the split with fewest phases is taken, then the one whose first differing phase ends
    earlier.  A constant series is one phase, and so is one too short for two.
    """
    n = len(values)
    centred = values - values[0] if n else values
    spread = float(np.var(centred)) if n else 0.0
    if n < 2 * shortest or spread == 0:
        return [(0, n)] if n else []
    centred = centred - centred.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (centred, centred**2))
    phase_price, equal = price * spread * np.log(n), 1e-10 * n * spread
    cost, count, end = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64), np.zeros(n + 1, np.int64)
    cost[n] = 0.0
    for start in range(n - shortest, -1, -1):  # cost[i]: the cheapest split of all values from i on
        ends = np.arange(start + shortest, n + 1)
        total = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start) + phase_price + cost[ends]
        tied = ends[total <= total.min() + equal]
        end[start] = tied[np.argmin(count[tied])]
        cost[start], count[start] = total[end[start] - start - shortest], count[end[start]] + 1
    found, at = [], 0
    while at < n:
        found.append((at, int(end[at])))
        at = int(end[at])
    return found


def stretched_distance(x: np.ndarray, y: np.ndarray) -> float:
    """The lowest sum of differences over all ways to stretch two series onto each other, by the longer one's length.

    A matching starts with both first values, ends with both last ones, and moves on in one series or both.
    Diagonals of the table of costs are worked out at once, and only the last two are kept.
    """
    n, m = len(x), len(y)
    last, before = np.full(n + 1, np.inf), np.full(n + 1, np.inf)  # place i + 1 holds the cost of ending at x[i]
    for step in range(n + m - 1):
        i = np.arange(max(0, step - m + 1), min(n - 1, step) + 1)
        cheapest = np.minimum(np.minimum(last[i + 1], last[i]), before[i]) if step else 0.0
        now = np.full(n + 1, np.inf)
        now[i + 1] = np.abs(x[i] - y[step - i]) + cheapest
        last, before = now, last
    return float(last[n]) / max(n, m)


def clock_offset(seconds: np.ndarray, values: np.ndarray, other_seconds: np.ndarray, other_values: np.ndarray, farthest: int, day: int) -> tuple[int, float] | None:
    """By how many seconds a curve's clock is ahead of another's, and how well they then correlate.

    An offset counts if the curves then share at least 10 seconds and half of the shorter one, and both vary there.
    The highest correlation wins, on a tie the smallest offset, then the negative one.
    """
    if not len(seconds) or not len(other_seconds):
        return None
    other = np.full(day, np.nan)
    other[other_seconds] = other_values
    tried = []
    for offset in range(-farthest, farthest + 1):
        matched = other[(seconds - offset) % day]
        both = ~np.isnan(matched)
        x, y = values[both], matched[both]
        if len(x) < 10 or 2 * len(x) < min(len(seconds), len(other_seconds)) or np.ptp(x) == 0 or np.ptp(y) == 0:
            continue
        x, y = x - x.mean(), y - y.mean()
        correlation = float(x @ y / np.sqrt(x @ x) / np.sqrt(y @ y))
        if np.isfinite(correlation):
            tried.append((round(correlation, 12), -abs(offset), -offset, correlation))
    best = max(tried, default=None)
    return best and (-best[2], best[3])
