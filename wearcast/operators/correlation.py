"""Kendall's rank correlation with ties, from inversions counted over sorted slices."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearcast.operators.ordering import with_position

# Rows compared by one task, at least; it grows with the square root of the rows.
SLICE = 4096


def inversions(values: np.ndarray) -> int:
    """Pairs of distinct numbers that stand in falling order.

    Numbers are split by one binary digit after the other, from the highest:
    among those equal so far, each 0 counts the 1s before it.
    """
    rank = np.argsort(np.argsort(values, kind="stable"), kind="stable")
    total = 0
    for bit in reversed(range(max(1, len(rank)).bit_length())):
        rank = rank[np.argsort(rank >> (bit + 1), kind="stable")]
        one = (rank >> bit) & 1
        before = np.cumsum(one) - one
        block = rank >> (bit + 1)
        first = np.flatnonzero(np.r_[True, block[1:] != block[:-1]]) if len(rank) else np.empty(0, np.int64)
        start = np.repeat(before[first], np.diff(np.r_[first, len(rank)]))
        total += int((before - start)[one == 0].sum())
    return total


def _between_slices(cells: pd.DataFrame) -> int:
    """Inversions between rows that share neither slice, from the number of rows in each pair of slices."""
    grid = np.zeros((cells["_sx"].max() + 1, cells["_sy"].max() + 1), np.int64)
    grid[cells["_sx"], cells["_sy"]] = cells["n"]
    earlier = np.cumsum(grid, axis=0) - grid
    higher = earlier[:, ::-1].cumsum(axis=1)[:, ::-1] - earlier
    return sum(int(a) * int(b) for a, b in zip(grid.ravel(), higher.ravel()) if a and b)


def kendall(df: DataFrame, group: list[str], x: str, y: str, slice_rows: int | None = None) -> DataFrame:
    """``group, n, tau``: Kendall's tau-b of each group; null if all ``x`` or all ``y`` are equal.

    Rows are numbered by ``x`` and by ``y`` and cut into slices both ways. A
    falling pair lies in one slice by ``x``, else in one by ``y``, else its order
    follows from the slices alone. So no task sees a whole group and no pairs
    are made. Rows with a null value don't count.
    """
    rows = df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(*group, F.col(x).alias("_x"), F.col(y).alias("_y"))
    keys = [F.col(c).asc_nulls_first() for c in group]
    # Equal rows have one number each way, so they are counted apart and give no falling pairs.
    numbered = with_position(with_position(rows, [*keys, F.col("_x"), F.col("_y")], "_px"),
                             [*keys, F.col("_y"), F.col("_x"), F.col("_px")], "_py")
    pairs = lambda n: n * (n - 1) / 2
    count = lambda *c: numbered.groupBy(*group, *c).agg(F.count(F.lit(1)).cast("decimal(38,0)").alias("c"))
    ties = lambda name, *c: count(*c).groupBy(*group).agg(F.sum(F.floor(pairs(F.col("c")))).alias(name))
    starts = numbered.groupBy(*group).agg(F.min("_px").alias("_fx"), F.min("_py").alias("_fy"), F.count(F.lit(1)).alias("n")).checkpoint()
    most = starts.agg(F.max("n")).first()[0] or 0
    size = slice_rows or max(SLICE, 32 * math.isqrt(most))
    match = lambda left, right: [left[c].eqNullSafe(right[c]) for c in group] or [F.lit(True)]
    own = F.broadcast(starts) if starts.count() <= 10_000 else starts
    cut = numbered.join(own, match(numbered, starts)).select(
        *[numbered[c] for c in group], "_px", "_py",
        F.floor((F.col("_px") - F.col("_fx")) / size).cast("long").alias("_sx"),
        F.floor((F.col("_py") - F.col("_fy")) / size).cast("long").alias("_sy")).checkpoint()
    schema = ", ".join([*[f"`{f.name}` {f.dataType.simpleString()}" for f in cut.select(*group).schema], "d string"])

    def per_group(count_of):
        def run(part: pd.DataFrame) -> pd.DataFrame:
            return part[group].head(1).assign(d=str(count_of(part)))
        return run

    in_slice = per_group(lambda part: inversions(part.sort_values("_px")["_py"].to_numpy()))
    # Pairs that also share a slice by x are counted there.
    in_other = per_group(lambda part: inversions(part.sort_values("_px")["_py"].to_numpy()) - sum(
        inversions(cell.sort_values("_px")["_py"].to_numpy()) for _, cell in part.groupby("_sx")))
    falling = (
        cut.groupBy(*group, "_sx").applyInPandas(in_slice, schema)
        .unionByName(cut.groupBy(*group, "_sy").applyInPandas(in_other, schema))
        .unionByName(cut.groupBy(*group, "_sx", "_sy").agg(F.count(F.lit(1)).alias("n"))
                     .groupBy(*group).applyInPandas(per_group(_between_slices), schema))
        .groupBy(*group).agg(F.sum(F.col("d").cast("decimal(38,0)")).alias("_falling")))
    result = starts
    for part in (falling, ties("_tx", "_x"), ties("_ty", "_y"), ties("_txy", "_x", "_y")):
        result = result.join(part, match(result, part)).select(*[result[c] for c in result.columns],
                                                               *[part[c] for c in part.columns if c not in group])
    every = F.floor(pairs(F.col("n").cast("decimal(38,0)")))
    # Pairs in the same order are all others but ties.
    ahead = every - F.col("_tx") - F.col("_ty") + F.col("_txy") - 2 * F.col("_falling")
    scale = F.sqrt((every - F.col("_tx")).cast("double")) * F.sqrt((every - F.col("_ty")).cast("double"))
    return result.select(*group, "n", F.try_divide(ahead.cast("double"), scale).alias("tau"))
