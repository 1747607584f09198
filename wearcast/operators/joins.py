"""Joins where a null key matches a null key, with side markers and checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearcast.operators.ordering import carry_forward, with_running_totals


def _and(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conds)


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where nulls match nulls; one copy of each key.

    The null-safe comparison stays an equi-join key, so Spark still picks a
    hash or sort-merge join. For outer joins the key is taken from whichever
    side has the row.
    """
    renamed = right.select(
        *[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys]
    )
    cond = _and([left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys])
    joined = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti"):
        return joined
    if how in ("inner", "left", "left_outer"):
        return joined.drop(*[f"_r_{k}" for k in keys])
    # Outer joins keep the right-hand keys (as ``_r_<key>``) for the caller.
    return joined


def merge_outer(left: DataFrame, right: DataFrame, keys: list[str], unmatched_nulls: bool = False) -> DataFrame:
    """Full outer merge with null-safe keys and a ``side`` marker.

    ``side`` is ``both``, ``left_only`` or ``right_only``; the key columns
    come from whichever side holds the row. With ``unmatched_nulls`` the left
    keys are known to be never null: right rows with a null key then match
    nothing and are appended, instead of meeting in one task of the join.
    """
    if unmatched_nulls:
        lacks = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
        matched = merge_outer(left, right.where(~lacks), keys)
        alone = right.where(lacks).withColumn("side", F.lit("right_only"))
        return matched.unionByName(alone, allowMissingColumns=True)
    lmark = left.withColumn("_in_left", F.lit(True))
    rmark = right.withColumn("_in_right", F.lit(True))
    joined = join_null_safe(lmark, rmark, keys, "full")
    in_l = F.col("_in_left").isNotNull()
    in_r = F.col("_in_right").isNotNull()
    key_cols = [F.when(in_l, F.col(k)).otherwise(F.col(f"_r_{k}")).alias(k) for k in keys]
    side = F.when(in_l & in_r, "both").when(in_l, "left_only").otherwise("right_only")
    others = [
        c for c in joined.columns
        if c not in keys and not c.startswith("_r_") and c not in ("_in_left", "_in_right")
    ]
    return joined.select(*key_cols, *others, side.alias("side"))


def key_cardinality(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Keys (null as one value) that occur more than once on either side."""
    lc = left.groupBy(key).agg(F.count(F.lit(1)).alias("left_count"))
    rc = right.groupBy(key).agg(F.count(F.lit(1)).alias("right_count"))
    both = merge_outer(lc, rc, [key])
    return both.select(
        key,
        F.coalesce("left_count", F.lit(0)).alias("left_count"),
        F.coalesce("right_count", F.lit(0)).alias("right_count"),
    ).where((F.col("left_count") > 1) | (F.col("right_count") > 1))


def asof_join(left: DataFrame, right: DataFrame, by: list[str], left_on: str, right_on: str,
              payload: list[str], direction: str = "backward", allow_exact: bool = True,
              tolerance=None, bounded: bool = True) -> DataFrame:
    """For each left row, the nearest right row of the same ``by`` key in time.

    ``backward`` takes the last right row at or before the left time,
    ``forward`` the first at or after it, ``nearest`` the closer of the two
    (backward on ties). ``tolerance`` bounds the distance: in seconds for
    times, else in the unit of the ``on`` columns; a null ``on`` never matches.

    Both sides are stacked and scanned in order. Where ``by`` splits the data
    into ``bounded`` groups, that is one window per key. Without a key, or with
    groups of any size, the rows are sorted into ranges and the last right row
    of each is carried into the next, so no group has to fit a task; of right
    rows at one time, ``backward`` then takes the one with the largest payload
    and ``forward`` the one with the smallest.
    """
    r_cols = [f"_r_{c}" for c in payload]
    lt = left.withColumn("_side", F.lit(1)).withColumn("_t", F.col(left_on))
    rt = right.where(F.col(right_on).isNotNull()).select(
        *by, F.col(right_on).alias("_t"), *[F.col(c).alias(f"_r_{c}") for c in payload],
        F.lit(0).alias("_side"))
    both = lt.unionByName(rt, allowMissingColumns=True)
    record = F.when(F.col("_side") == 0, F.struct(F.col("_t").alias("t"), *r_cols))

    def scan(before_first: bool, forward: bool):
        # Either way the frame is a running one: forward scans go from last to first.
        side_order = F.col("_side") if before_first else -F.col("_side")
        order = [F.col("_t").desc(), side_order.desc()] if forward else [F.col("_t"), side_order]
        w = Window.partitionBy(*by).orderBy(*order)
        return F.last(record, ignorenulls=True).over(
            w.rowsBetween(Window.unboundedPreceding, Window.currentRow))

    is_time = left.schema[left_on].dataType.typeName().startswith(("timestamp", "date"))

    def gap(earlier: Column, later: Column) -> Column:
        if is_time:
            return F.timestamp_diff("MICROSECOND", earlier, later) / F.lit(1e6)
        return later.cast("double") - earlier.cast("double")

    if by and bounded:
        both = both.withColumn("_b", scan(allow_exact, False)).withColumn("_f", scan(not allow_exact, True))
    else:
        keyed = F.when(F.col("_side") == 0, F.struct(F.col("_t").alias("t"), *r_cols, F.struct(F.lit(0), *by).alias("by")))
        own_key = F.struct(F.lit(0), *by)
        for name, rows_first in (("_b", allow_exact), ("_f", not allow_exact)):
            if direction == {"_b": "forward", "_f": "backward"}[name]:
                both = both.withColumn(name, F.lit(None).cast(both.select(keyed).schema[0].dataType))
                continue
            order = [*by, "_t", F.col("_side") if rows_first else -F.col("_side"), *r_cols]
            order = [F.asc_nulls_first(c) if name == "_b" else F.desc_nulls_last(c) for c in order]
            both = carry_forward(both, order, {name: keyed})
            both = both.withColumn(name, F.when(F.col(f"{name}.by").eqNullSafe(own_key), F.col(name)))
    scanned = both.where(F.col("_side") == 1)
    if not allow_exact:
        scanned = scanned.withColumn("_b", F.when(F.col("_b.t") < F.col("_t"), F.col("_b"))) \
                         .withColumn("_f", F.when(F.col("_f.t") > F.col("_t"), F.col("_f")))

    if direction == "backward":
        pick = F.col("_b")
    elif direction == "forward":
        pick = F.col("_f")
    elif direction == "nearest":
        closer_back = gap(F.col("_b.t"), F.col("_t")) <= gap(F.col("_t"), F.col("_f.t"))
        pick = F.when(F.col("_f").isNull(), F.col("_b")).when(F.col("_b").isNull(), F.col("_f")) \
            .when(closer_back, F.col("_b")).otherwise(F.col("_f"))
    else:
        raise ValueError("direction must be backward, forward or nearest")
    out = scanned.withColumn("_m", F.when(F.col("_t").isNotNull(), pick))
    if tolerance is not None:
        near = F.abs(gap(F.col("_m.t"), F.col("_t"))) <= F.lit(float(tolerance))
        out = out.withColumn("_m", F.when(near, F.col("_m")))
    return out.select(*left.columns, *[F.col(f"_m._r_{c}").alias(c) for c in payload])


def interval_join(points: DataFrame, intervals: DataFrame, by: list[str], point: str,
                  low: str, high: str) -> DataFrame:
    """Pairs of a point and each interval of the same key holding it (closed ends).

    An equi-join on ``by``, which must split the data into bounded groups,
    filtered by the bounds; a very wide interval costs no more than a narrow one.
    """
    return points.join(intervals, by).where((F.col(point) >= F.col(low)) & (F.col(point) <= F.col(high)))


# Points of one slice; an interval is compared in vain with fewer than two slices of them.
SLICE = 64


def interval_join_sorted(points: DataFrame, intervals: DataFrame, point: str, low: str, high: str,
                         by: list[str] = ()) -> DataFrame:
    """As :func:`interval_join`, without a key or with groups of any size.

    All points are numbered in order and cut into slices. An interval's ends
    are placed in the same order and it is joined to the slices between them.
    It holds all points of every slice but its first and last, so the work
    grows with the rows and the pairs returned, however long the intervals.
    Rows with a null key, point or end match nothing.
    """
    by = list(by)
    own, other = F.struct(*points.columns), F.struct(*intervals.columns)
    no_point = F.lit(None).cast(points.select(own).schema[0].dataType)
    no_interval = F.lit(None).cast(intervals.select(other).schema[0].dataType)
    keys = [F.col(c).alias(f"_k{i}") for i, c in enumerate(by)]
    known = lambda columns: reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])
    # At one place in the order: starts of intervals, then points, then ends.
    at_ends = F.explode(F.array(F.struct(F.col(low).alias("_at"), F.lit(0).alias("_kind")),
                                F.struct(F.col(high).alias("_at"), F.lit(2).alias("_kind"))))
    ends = (intervals.where(known([*by, low, high]) & (F.col(low) <= F.col(high)))
            .select(*keys, F.monotonically_increasing_id().alias("_id"), other.alias("_interval"), low, high)
            .select("*", at_ends.alias("_end"))
            .select(*[f"_k{i}" for i in range(len(by))], "_end.*", "_id", no_point.alias("_point"), "_interval"))
    stacked = points.where(known([*by, point])).select(
        *keys, F.col(point).alias("_at"), F.lit(1).alias("_kind"), F.lit(None).cast("long").alias("_id"),
        own.alias("_point"), no_interval.alias("_interval")).unionByName(ends)
    placed = with_running_totals(stacked, [*[F.col(f"_k{i}") for i in range(len(by))], F.col("_at"), F.col("_kind")],
                                 {"_n": F.when(F.col("_kind") == 1, 1).otherwise(0)})
    # Points are numbered from 1; an interval holds those after its first count, up to its last.
    numbered = placed.where("_kind = 1").select("_point", F.col("_n").alias("_place"), F.floor(F.col("_n") / SLICE).alias("_slice"))
    spans = placed.where("_kind <> 1").groupBy("_id").agg(
        F.min("_n").alias("_after"), F.max("_n").alias("_upto"), F.first("_interval").alias("_interval")
    ).where("_after < _upto").withColumn(
        "_slice", F.explode(F.sequence(F.floor((F.col("_after") + 1) / SLICE), F.floor(F.col("_upto") / SLICE))))
    pairs = numbered.join(spans, "_slice").where("_place > _after AND _place <= _upto")
    return pairs.select("_point.*", *[F.col("_interval")[c].alias(c) for c in intervals.columns if c not in by])


def overlapping_pairs(periods: DataFrame, by: list[str], key: str, start: str, end: str) -> DataFrame:
    """Pairs of rows of the same ``by`` key whose periods share a moment.

    A period holds its start but not its end; a null end is open. Each pair
    comes once, the smaller ``key`` first, with the shared period. Rows with a
    null key, no start, or an end not later than the start have no period.
    """
    valid = periods.where(F.col(start).isNotNull() & (F.col(end).isNull() | (F.col(end) > F.col(start))))
    first = valid.select(*by, F.col(key).alias("first_id"), F.col(start).alias("_s1"), F.col(end).alias("_e1"))
    second = valid.select(*by, F.col(key).alias("second_id"), F.col(start).alias("_s2"), F.col(end).alias("_e2"))
    before = lambda s, e: F.col(e).isNull() | (F.col(s) < F.col(e))
    shared = first.join(second, by).where(
        (F.col("first_id") < F.col("second_id")) & before("_s1", "_e2") & before("_s2", "_e1"))
    return shared.select(*by, "first_id", "second_id", F.greatest("_s1", "_s2").alias("overlap_start"),
                         F.least("_e1", "_e2").alias("overlap_end"))


def merge_ordered(left: DataFrame, right: DataFrame, by: list[str], on: str,
                  fill: list[str]) -> DataFrame:
    """Full merge on ``by`` and ``on`` in the order of ``on``, with forward fill.

    Rows of both sides with equal keys become one row. Each ``fill`` column
    then carries its last non-null value forward within ``by``, so a row of
    one side shows what the other side said last.
    """
    merged = left.join(right, [*by, on], "full")
    so_far = Window.partitionBy(*by).orderBy(F.col(on)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return merged.withColumns({c: F.last(c, ignorenulls=True).over(so_far) for c in fill})
