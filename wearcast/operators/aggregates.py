"""Grouped statistics with the library's conventions.

Missing values are skipped, an all-missing sum is 0, dispersion uses the
sample divisor n - 1, and skewness and kurtosis are bias-corrected. Exact
quantiles and average ranks are computed from a distributed sort, never by
gathering a group's values into one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearcast.operators.joins import join_null_safe
from wearcast.operators.ordering import with_position, with_running_totals


# Per-group tables up to this many rows are broadcast to their join.
BROADCAST_GROUPS = 100_000


def clean(c: Column) -> Column:
    """Null for NaN, so aggregates skip both."""
    return F.when(~F.isnan(c), c)


def dispersion(df: DataFrame, group: list[str], value: str) -> DataFrame:
    """n, sample variance, deviation, standard error and mean absolute deviation.

    The mean absolute deviation takes a second pass against the group means,
    which are joined back as a small per-group table.
    """
    x = clean(F.col(value))
    vals = df.select(*group, x.alias("_x"))
    first = vals.groupBy(*group).agg(
        F.count("_x").alias("n"),
        F.var_samp("_x").alias("var"),
        F.avg("_x").alias("_mean"),
    )
    means = first.select(*group, "_mean")
    # Few groups each hold a large share of the rows: their means are broadcast once they are counted.
    if means.count() <= BROADCAST_GROUPS:
        means = F.broadcast(means)
    dev = (
        join_null_safe(vals, means, group, "left")
        .groupBy(*group)
        .agg(F.avg(F.abs(F.col("_x") - F.col("_mean"))).alias("mad"))
    )
    out = join_null_safe(first, dev, group, "left")
    few = F.col("n") < 2
    return out.select(
        *group,
        "n",
        F.when(~few, F.col("var")).alias("var"),
        F.when(~few, F.sqrt("var")).alias("std"),
        F.when(~few, F.sqrt("var") / F.sqrt(F.col("n"))).alias("sem"),
        F.when(F.col("n") > 0, F.col("mad")).alias("mad"),
    )


def shape(df: DataFrame, group: list[str], value: str) -> DataFrame:
    """Bias-corrected skewness (n >= 3) and excess kurtosis (n >= 4).

    Spark's one-pass population moments are rescaled to the sample forms;
    a constant group gives 0 for both.
    """
    x = clean(F.col(value))
    agg = df.select(*group, x.alias("_x")).groupBy(*group).agg(
        F.count("_x").alias("n"),
        F.var_pop("_x").alias("_m2"),
        F.skewness("_x").alias("_g1"),
        F.kurtosis("_x").alias("_g2"),
    )
    n = F.col("n").cast("double")
    flat = F.col("_m2") == 0
    skew = F.when(F.col("n") < 3, None).when(flat, 0.0).otherwise(
        F.sqrt(n * (n - 1)) / (n - 2) * F.col("_g1")
    )
    kurt = F.when(F.col("n") < 4, None).when(flat, 0.0).otherwise(
        (n - 1) / ((n - 2) * (n - 3)) * ((n + 1) * (F.col("_g2") + 3) - 3 * (n - 1))
    )
    return agg.select(*group, "n", skew.alias("skew"), kurt.alias("kurt"))


def _ranked_values(df: DataFrame, group: list[str], value: str) -> tuple[DataFrame, int]:
    """Non-null values with their 0-based index ``_i`` in the group's sort and size ``_n``.

    Also returns the number of groups.
    """
    vals = df.select(*group, clean(F.col(value)).alias("_x")).where(F.col("_x").isNotNull())
    order = [*[F.col(g).asc_nulls_first() for g in group], F.col("_x").asc()]
    pos = with_position(vals, order, "_p")
    starts = pos.groupBy(*group).agg(F.min("_p").alias("_start"), F.count(F.lit(1)).alias("_n"))
    # Few groups (such as damage types) each hold a large share of the rows;
    # their one-row-per-group offsets are broadcast once that count is checked.
    groups = starts.count()
    if groups <= BROADCAST_GROUPS:
        starts = F.broadcast(starts)
    joined = join_null_safe(pos, starts, group)
    return joined.select(*group, "_x", (F.col("_p") - F.col("_start")).alias("_i"), "_n"), groups


def exact_quantiles(df: DataFrame, group: list[str], value: str, qs: dict[str, float]) -> DataFrame:
    """Exact linear-interpolation quantiles per group: x[lo] + (x[hi] - x[lo]) * frac.

    For sorted values x0..x(n-1) the position is (n - 1) q. Values are sorted
    across the cluster; only the needed order statistics are joined back.
    Groups with no values are absent; callers join them to their counts.
    """
    ranked, groups = _ranked_values(df, group, value)
    counts = ranked.select(*group, "_n").distinct()
    wanted = None
    for name, q in qs.items():
        p = (F.col("_n") - 1) * F.lit(float(q))
        w = counts.select(
            *group, F.lit(name).alias("_q"), F.floor(p).alias("_lo"), F.ceil(p).alias("_hi"),
            (p - F.floor(p)).alias("_frac"),
        )
        wanted = w if wanted is None else wanted.unionByName(w)
    need = wanted.select(*group, F.col("_lo").alias("_i")).unionByName(
        wanted.select(*group, F.col("_hi").alias("_i"))
    ).distinct()
    # At most two order statistics per group and quantile are needed.
    small = groups * 2 * len(qs) <= BROADCAST_GROUPS
    stats = join_null_safe(ranked, F.broadcast(need) if small else need, group + ["_i"],
                           "left_semi").select(*group, "_i", "_x")
    lo = stats.withColumnRenamed("_i", "_lo").withColumnRenamed("_x", "_xlo")
    hi = stats.withColumnRenamed("_i", "_hi").withColumnRenamed("_x", "_xhi")
    joined = join_null_safe(join_null_safe(wanted, lo, group + ["_lo"]), hi, group + ["_hi"])
    result = joined.select(
        *group, "_q", (F.col("_xlo") + (F.col("_xhi") - F.col("_xlo")) * F.col("_frac")).alias("_v")
    )
    return result.groupBy(*group).pivot("_q", list(qs)).agg(F.first("_v"))


def rank_in_group(df: DataFrame, group: list[str], value: str, name: str = "rank",
                  method: str = "average") -> DataFrame:
    """1-based rank of each row's value in its group.

    ``method`` says what ties share: their ``average``, ``min`` or ``max``
    place, or with ``dense`` the number of distinct values up to theirs.

    Null and NaN values get a null rank. Equal values are counted first, so a
    common value is one row; its places follow from running totals over a
    distributed sort of the distinct values.
    """
    distinct = df.select(*group, clean(F.col(value)).alias("_x")).where(F.col("_x").isNotNull()).groupBy(
        *group, "_x").agg(F.count(F.lit(1)).alias("_copies"))
    total = with_running_totals(distinct, [*[F.col(g).asc_nulls_first() for g in group], F.col("_x").asc()],
                                {"_upto": F.col("_copies"), "_level": F.lit(1)})
    before = total.groupBy(*group).agg(F.min(F.col("_upto") - F.col("_copies")).alias("_before"),
                                       (F.min("_level") - 1).alias("_levels_before"))
    last = F.col("_upto") - F.col("_before")
    places = {"average": last - (F.col("_copies") - 1) / 2, "max": last, "min": last - F.col("_copies") + 1,
              "dense": F.col("_level") - F.col("_levels_before")}
    spans = join_null_safe(total, before, group).select(*group, "_x", places[method].alias(name))
    keyed = df.withColumn("_x", clean(F.col(value)))
    return join_null_safe(keyed, spans, [*group, "_x"], "left").drop("_x")


def value_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows per distinct value (nulls as their own value) and their share."""
    counts = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    total = df.count()
    return counts.withColumn("share", F.col("n") / F.lit(float(total)) if total else F.lit(None))


def all_modes(df: DataFrame, group: list[str], value: str) -> DataFrame:
    """Every value tied for the highest count within each group."""
    counts = df.groupBy(*group, value).agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy(*group).agg(F.max("n").alias("n"))
    return join_null_safe(counts, best, [*group, "n"], "left_semi")


def ohlc(df: DataFrame, group: list[str], value: str, order: str) -> DataFrame:
    """First, highest, lowest and last non-null value per group in ``order``."""
    v = clean(F.col(value))
    kept = df.select(*group, order, v.alias("_v"))
    key = F.when(F.col("_v").isNotNull(), F.col(order))
    return kept.groupBy(*group).agg(
        F.min_by("_v", key).alias("open"),
        F.max("_v").alias("high"),
        F.min("_v").alias("low"),
        F.max_by("_v", key).alias("close"),
    )


def keep_groups(df: DataFrame, group: list[str], condition) -> DataFrame:
    """Whole groups whose aggregate meets ``condition`` (a function of counts)."""
    sizes = df.groupBy(*group).agg(F.count(F.lit(1)).alias("_size"))
    chosen = sizes.where(condition(F.col("_size"))).select(*group)
    return join_null_safe(df, chosen, group, "left_semi")


def cell_density(df: DataFrame, group: list[str], cells: dict[str, tuple[str, float]], weight: Column) -> DataFrame:
    """Histogram over several columns at once: count, weight and density of every cell that holds a row.

    ``cells`` maps an output name to a column and the cells' width there; a cell
    is named by its lower ends, which are multiples of the widths. Empty cells
    take no room. The density of a group adds up to 1 over its cells' areas.
    """
    placed = df.select(*group, weight.alias("_w"), *[
        (F.floor(F.col(c) / F.lit(float(width))) * F.lit(float(width))).alias(name) for name, (c, width) in cells.items()])
    counted = placed.groupBy(*group, *cells).agg(F.count(F.lit(1)).alias("count"), F.sum("_w").alias("weight"))
    whole = counted.groupBy(*[F.col(c).alias(f"_{c}") for c in group]).agg(F.sum("weight").alias("_all"))
    match = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in group] or [F.lit(True)]
    area = math.prod(float(width) for _, width in cells.values())
    return counted.join(whole, match).select(
        *group, *cells, "count", "weight", (F.col("weight") / (F.col("_all") * F.lit(area))).alias("density"))


def equal_width_histogram(df: DataFrame, value: str, bins: int):
    """Counts in ``bins`` equal-width bins over [min, max], every bin listed.

    Bins are closed on the left; the last one is closed on both ends. A
    constant column spans [v - 0.5, v + 0.5]. Only min and max reach the
    driver.
    """
    spark = df.sparkSession
    x = clean(F.col(value))
    vals = df.select(x.alias("_x")).where(F.col("_x").isNotNull())
    lo, hi = vals.agg(F.min("_x"), F.max("_x")).first()
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    if lo is None:
        edges = grid.select("bin", F.lit(None).cast("double").alias("left_edge"),
                            F.lit(None).cast("double").alias("right_edge"))
        return edges.withColumn("count", F.lit(0).cast("bigint"))
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    edge = lambda k: F.lit(lo) + k * F.lit(width)
    raw = F.least(F.floor((F.col("_x") - F.lit(lo)) / F.lit(width)), F.lit(bins - 1)).cast("int")
    # Division can land a value that lies on an edge one bin off; the edges as computed decide.
    b = (F.when(F.col("_x") < edge(F.col("_b")), F.col("_b") - 1)
         .when((F.col("_b") < bins - 1) & (F.col("_x") >= edge(F.col("_b") + 1)), F.col("_b") + 1)
         .otherwise(F.col("_b")))
    counts = vals.withColumn("_b", raw).select(b.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    edges = grid.select(
        "bin",
        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("left_edge"),
        F.when(F.col("bin") == bins - 1, F.lit(hi))
        .otherwise(F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("right_edge"),
    )
    return edges.join(counts, "bin", "left").fillna(0, subset=["count"]).orderBy("bin")
