"""Medians and quantiles of sliding windows, kept sorted from one window to the next."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence


def sorted_windows(values: Sequence[float | None], before: int, after: int = 0) -> Iterator[list[float]]:
    """For each place, the values up to ``before`` places before and ``after`` places behind it, sorted.

    Nulls and NaN are left out. Each step adds the value that enters the window
    and takes out the one that leaves it; the list is the same object each time.
    """
    known = [v if v is not None and v == v else None for v in values]
    window: list[float] = []
    for v in known[:after]:
        if v is not None:
            insort(window, v)
    for place in range(len(known)):
        if place + after < len(known) and known[place + after] is not None:
            insort(window, known[place + after])
        if place > before and known[place - before - 1] is not None:
            del window[bisect_left(window, known[place - before - 1])]
        yield window


def quantile(ordered: list[float], q: float) -> float | None:
    """The ``q`` quantile of sorted values, linear between neighbours."""
    if not ordered:
        return None
    place = q * (len(ordered) - 1)
    low = int(place)
    high = min(low + 1, len(ordered) - 1)
    if ordered[low] == ordered[high]:
        return ordered[low]
    return ordered[low] + (ordered[high] - ordered[low]) * (place - low)


def median(ordered: list[float]) -> float:
    """The middle value, or the mean of the middle two."""
    half = len(ordered) // 2
    return ordered[half] if len(ordered) % 2 else (ordered[half - 1] + ordered[half]) / 2


def rolling_quantiles(values: Sequence[float | None], rows: int, qs: Sequence[float], min_count: int = 1) -> list[list]:
    """For each of ``qs``, the quantile over the last ``rows`` places; null below ``min_count`` values."""
    found = [[quantile(w, q) if len(w) >= min_count else None for q in qs] for w in sorted_windows(values, rows - 1)]
    return [[row[i] for row in found] for i in range(len(qs))]


def spikes(values: Sequence[float | None], reach: int, limit: float) -> tuple[list, list, list]:
    """Median around each finite value, whether the value is a spike, and the value or else that median.

    A window holds ``reach`` finite values to either side. A spike differs from
    the median by more than ``limit`` normal deviations, estimated from the
    median distance to the median.
    """
    places = [i for i, v in enumerate(values) if v is not None and abs(v) < float("inf")]
    middle, spike, cleaned = [None] * len(values), [False] * len(values), [None] * len(values)
    for i, window in zip(places, sorted_windows([values[i] for i in places], reach, reach)):
        middle[i] = median(window)
        spread = median(sorted(abs(v - middle[i]) for v in window))
        spike[i] = abs(values[i] - middle[i]) > limit * 1.4826 * spread
        cleaned[i] = middle[i] if spike[i] else values[i]
    return middle, spike, cleaned
