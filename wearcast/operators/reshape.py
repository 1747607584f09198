"""Binning, indicator columns, unpivoting and dense codes."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearcast.operators.ordering import with_position


def cut(x: Column, edges: list[float], include_lowest: bool = True) -> Column:
    """0-based bin of ``x`` for right-closed bins (e[i], e[i+1]].

    With ``include_lowest`` the first bin also holds e[0]. Values outside the
    edges, null and NaN give null.
    """
    expr = F.lit(None).cast("int")
    for i in reversed(range(len(edges) - 1)):
        lo, hi = edges[i], edges[i + 1]
        low_ok = (x >= F.lit(lo)) if (i == 0 and include_lowest) else (x > F.lit(lo))
        high_ok = F.lit(True) if math.isinf(hi) and hi > 0 else (x <= F.lit(hi))
        expr = F.when(low_ok & high_ok, F.lit(i)).otherwise(expr)
    return F.when(x.isNotNull() & ~F.isnan(x), expr)


def one_hot(value: Column, categories: list[str], prefix: str, with_null: bool = True) -> list[Column]:
    """Integer indicators per category (exact match), plus one for null."""
    cols = [
        F.coalesce((value == F.lit(c)).cast("int"), F.lit(0)).alias(f"{prefix}_{c}")
        for c in categories
    ]
    if with_null:
        cols.append(value.isNull().cast("int").alias(f"{prefix}_nan"))
    return cols


def melt(df: DataFrame, ids: list[str], values: list[str], var: str = "field",
         value: str = "value") -> DataFrame:
    """Long form of ``values`` columns; null values are kept as rows."""
    return df.unpivot(ids, values, var, value)


def dense_codes(df: DataFrame, keys: list[str], code: str = "code") -> DataFrame:
    """Number the distinct non-null key tuples 0, 1, 2 ... in sorted order.

    The distinct keys are range-sorted across the cluster and numbered with
    per-partition offsets; the codes are then joined back. Rows with a null
    key get -1.
    """
    complete = None
    for k in keys:
        c = F.col(k).isNotNull()
        complete = c if complete is None else complete & c
    distinct = df.where(complete).select(*keys).distinct()
    coded = with_position(distinct, [F.col(k).asc() for k in keys], code)
    # Rows with a missing key can be a large share of the table; they take
    # -1 directly instead of all meeting in one partition of the join.
    keyed = df.where(complete).join(coded, keys, "inner")
    missing = df.where(~complete).withColumn(code, F.lit(-1).cast("bigint"))
    return keyed.withColumn(code, F.col(code).cast("bigint")).unionByName(missing)
