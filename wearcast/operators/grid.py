"""Values of a series at regular distances, from one walk over its readings."""

from __future__ import annotations

import numpy as np


def distinct_points(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Complete, finite points in order of ``x``; where an ``x`` repeats, the last one counts."""
    known = np.isfinite(x) & np.isfinite(y)
    x, y = x[known][::-1], y[known][::-1]
    x, first = np.unique(x, return_index=True)
    return x, y[first]


def at_regular_distances(x: np.ndarray, y: np.ndarray, step: float) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """The multiples of ``step`` between the first and last of rising ``x``, as whole numbers, and values there.

    ``linear`` lies on the line between the neighbouring points, ``following``
    is the value of the next point, and ``nearest`` that of the closer one, the
    later of two at the same distance.
    """
    if not len(x):
        return np.empty(0, np.int64), {name: np.empty(0) for name in ("linear", "nearest", "following")}
    numbers = np.arange(np.ceil(x[0] / step), np.floor(x[-1] / step) + 1).astype(np.int64)
    grid = numbers * step
    after = np.searchsorted(x, grid)
    before = np.maximum(after - (x[after] > grid), 0)
    closer = np.where(grid - x[before] < x[after] - grid, before, after)
    return numbers, {"linear": np.interp(grid, x, y), "nearest": y[closer], "following": y[after]}
