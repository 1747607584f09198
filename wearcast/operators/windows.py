"""Order-dependent operators over explicit partition and order columns.

These run as Spark window functions, so each partition key must be a
bounded group (a series, a vehicle). Frames are row-based unless stated.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def spec(part: list[str], order: list[str]) -> WindowSpec:
    return Window.partitionBy(*part).orderBy(*order)


def backwards(part: list[str], order: list[str]) -> WindowSpec:
    """The same rows from last to first, for values that come from later rows."""
    return Window.partitionBy(*part).orderBy(*[F.desc(c) for c in order])


def running(w: WindowSpec) -> WindowSpec:
    return w.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def trailing(w: WindowSpec, rows: int) -> WindowSpec:
    """The current row and the ``rows - 1`` rows before it."""
    return w.rowsBetween(-(rows - 1), Window.currentRow)


def cumulative(value: Column, w: WindowSpec, how: str) -> Column:
    """Running ``max``/``min``/``sum`` of non-null values; null on null rows."""
    fn = {"max": F.max, "min": F.min, "sum": F.sum}[how]
    return F.when(value.isNotNull(), fn(value).over(running(w)))


def forward_fill(value: Column, w: WindowSpec, limit: int | None = None) -> Column:
    """The last non-null value so far, carried over at most ``limit`` rows."""
    frame = running(w) if limit is None else trailing(w, limit + 1)
    return F.last(value, ignorenulls=True).over(frame)


def backward_fill(value: Column, reverse: WindowSpec, limit: int | None = None) -> Column:
    """The next non-null value; ``reverse`` runs from last to first (:func:`backwards`).

    A running frame keeps the cost linear; a frame that ends with the
    partition would be read again for every row.
    """
    return forward_fill(value, reverse, limit)


def diff(value: Column, w: WindowSpec, periods: int = 1) -> Column:
    return value - F.lag(value, periods).over(w)


def ratio_change(value: Column, previous: Column) -> Column:
    """value / previous - 1, with IEEE results for a zero previous value."""
    return (
        F.when(value.isNull() | previous.isNull(), F.lit(None).cast("double"))
        .when(previous != 0, value / previous - 1)
        .when(value > 0, F.lit(math.inf))
        .when(value < 0, F.lit(-math.inf))
        .otherwise(F.lit(math.nan))
    )


def interpolate_linear(x: Column, y: Column, w: WindowSpec, reverse: WindowSpec) -> Column:
    """Linear interpolation of null ``y`` in ``x`` between known neighbours.

    Known rows have both values; rows outside the first and last known row,
    or with null ``x``, stay null. Equal neighbour ``x`` gives the earlier y.
    """
    known = F.when(x.isNotNull() & y.isNotNull(), F.struct(x.alias("x"), y.alias("y")))
    prev = F.last(known, ignorenulls=True).over(running(w))
    nxt = backward_fill(known, reverse)
    span = nxt["x"] - prev["x"]
    est = F.when(span == 0, prev["y"]).otherwise(
        prev["y"] + (nxt["y"] - prev["y"]) * (x - prev["x"]) / span
    )
    return F.when(y.isNotNull(), y).when(x.isNotNull() & prev.isNotNull() & nxt.isNotNull(), est)


def rolling_stats(value: Column, w: WindowSpec, rows: int, min_count: int) -> dict[str, Column]:
    """Mean, sample deviation, min and max over a trailing frame.

    All are null unless the frame holds at least ``min_count`` non-null values.
    """
    frame = trailing(w, rows)
    enough = F.count(value).over(frame) >= min_count
    return {
        "mean": F.when(enough, F.avg(value).over(frame)),
        "std": F.when(enough, F.stddev_samp(value).over(frame)),
        "low": F.when(enough, F.min(value).over(frame)),
        "high": F.when(enough, F.max(value).over(frame)),
    }


def rolling_pair(x: Column, y: Column, w: WindowSpec, rows: int, min_count: int) -> dict[str, Column]:
    """Pearson correlation and sample covariance over complete pairs of a frame."""
    frame = trailing(w, rows)
    both = x.isNotNull() & y.isNotNull()
    px, py = F.when(both, x), F.when(both, y)
    n = F.count(px).over(frame)
    flat = (F.max(px).over(frame) == F.min(px).over(frame)) | (
        F.max(py).over(frame) == F.min(py).over(frame)
    )
    ok = (n >= min_count) & ~flat
    cov = F.covar_samp(px, py).over(frame)
    # The correlation is built from safe divisions: a constant frame would
    # otherwise divide by zero.
    spread = F.stddev_samp(px).over(frame) * F.stddev_samp(py).over(frame)
    return {
        "corr": F.when(ok, F.try_divide(cov, spread)),
        "cov": F.when(ok, cov),
    }


def weighted_trailing(value: Column, w: WindowSpec, weights: list[float]) -> Column:
    """Weighted mean over the last ``len(weights)`` rows (oldest first).

    Null unless every value in the frame exists.
    """
    k = len(weights)
    terms = [F.lag(value, k - 1 - i).over(w) for i in range(k)]
    complete = F.lit(True)
    total = F.lit(0.0)
    for wt, t in zip(weights, terms):
        complete = complete & t.isNotNull()
        total = total + F.lit(wt) * t
    return F.when(complete, total / F.lit(float(sum(weights))))


def triangular_weights(n: int) -> list[float]:
    """Triangular window weights of odd or even length ``n``."""
    if n % 2:
        half = (n + 1) / 2
        return [(half - abs(i + 1 - half)) / half for i in range(n)]
    half = n / 2
    return [(half - abs(i + 0.5 - half)) / half for i in range(n)]


def expanding_stats(value: Column, w: WindowSpec) -> dict[str, Column]:
    frame = running(w)
    n = F.count(value).over(frame)
    return {
        "n": n,
        "mean": F.when(n > 0, F.avg(value).over(frame)),
        "high": F.when(n > 0, F.max(value).over(frame)),
        "std": F.when(n > 1, F.stddev_samp(value).over(frame)),
    }
