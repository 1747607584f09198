"""Analytics along each damage series, one row per reading.

Every job here starts from the long form of the damage histories
(:func:`wearcast.plans.series.series_readings`) and orders readings by
``pos`` within ``(damage_id, damage_type_id)``. A series is bounded by the
length of one document's arrays, so window partitions stay small.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.operators import aggregates as A
from wearcast.operators import windows as W
from wearcast.operators.decay import weighted_moments
from wearcast.operators.rolling import rolling_quantiles, spikes
from wearcast.plans.series import (
    SERIES_READINGS_SQL_CTE,
    explode_arrays,
    readings_of,
    series_readings,
    series_readings_arrays,
)
from wearcast.sources import tables

SERIES = ["damage_id", "damage_type_id"]
KEY = SERIES + ["pos"]


def _w():
    return W.spec(SERIES, ["pos"])


def _back():
    return W.backwards(SERIES, ["pos"])


def ordered_readings(spark: SparkSession, root: str) -> DataFrame:
    """All readings, with each document's series in one partition.

    The documents are dealt out before they are exploded, so windows along a
    series need no shuffle of single readings.
    """
    return readings_of(tables.damage_documents(spark, root).repartition("_id"))


def cumulative_wear(spark: SparkSession, root: str) -> DataFrame:
    """Running maximum and total of damage along each series."""
    r = ordered_readings(spark, root)
    d = F.col("damage")
    return r.select(
        *KEY,
        W.cumulative(d, _w(), "max").alias("cum_max"),
        W.cumulative(d, _w(), "sum").alias("cum_sum"),
    )


def reading_increments(spark: SparkSession, root: str) -> DataFrame:
    """Change in distance and damage from the previous reading, and relative change."""
    r = ordered_readings(spark, root)
    filled = r.withColumn("_f", W.forward_fill(F.col("damage"), _w()))
    return filled.select(
        *KEY,
        W.diff(F.col("mileage"), _w()).alias("mileage_diff"),
        W.diff(F.col("damage"), _w()).alias("damage_diff"),
        W.ratio_change(F.col("_f"), F.lag("_f").over(_w())).alias("damage_pct"),
    )


def fill_missing_damage(spark: SparkSession, root: str) -> DataFrame:
    """Damage gaps filled from the nearest earlier and the nearest later reading."""
    r = ordered_readings(spark, root)
    d = F.col("damage")
    return r.select(
        *KEY,
        W.forward_fill(d, _w()).alias("damage_ffill"),
        W.backward_fill(d, _back()).alias("damage_bfill"),
    )


def interpolate_damage(spark: SparkSession, root: str) -> DataFrame:
    """Missing damage estimated linearly in distance between known neighbours."""
    r = ordered_readings(spark, root)
    return r.select(
        *KEY, W.interpolate_linear(F.col("mileage"), F.col("damage"), _w(), _back()).alias("damage")
    )


def rolling_damage_mean(spark: SparkSession, root: str, rows: int = 5) -> DataFrame:
    """Mean, deviation and extremes of damage over the last ``rows`` readings."""
    r = ordered_readings(spark, root)
    stats = W.rolling_stats(F.col("damage"), _w(), rows, rows)
    return r.select(*KEY, *[c.alias(n) for n, c in stats.items()])


def rolling_damage_distance_corr(spark: SparkSession, root: str, rows: int = 10) -> DataFrame:
    """Correlation and covariance of damage with distance over the last readings."""
    r = ordered_readings(spark, root)
    pair = W.rolling_pair(F.col("mileage"), F.col("damage"), _w(), rows, rows)
    return r.select(*KEY, pair["corr"].alias("corr"), pair["cov"].alias("cov"))


def weighted_damage_smoothing(spark: SparkSession, root: str, rows: int = 5) -> DataFrame:
    """Triangular weighted mean of damage over the last ``rows`` readings."""
    r = ordered_readings(spark, root)
    smooth = W.weighted_trailing(F.col("damage"), _w(), W.triangular_weights(rows))
    return r.select(*KEY, smooth.alias("smooth"))


def expanding_damage_stats(spark: SparkSession, root: str) -> DataFrame:
    """Statistics of damage from the start of each series to each reading."""
    r = ordered_readings(spark, root)
    stats = W.expanding_stats(F.col("damage"), _w())
    return r.select(*KEY, *[stats[n].alias(n) for n in ("n", "mean", "high", "std")])


def ewm_damage(spark: SparkSession, root: str, span: float = 5.0) -> DataFrame:
    """Exponentially weighted mean of damage along each series.

    Each series is computed as a whole array in its own row, without a shuffle.
    """
    alpha = 2.0 / (span + 1.0)

    def means(damage: Sequence) -> tuple[np.ndarray]:
        values = np.array(damage, dtype=float)
        return (weighted_moments(values, values, alpha)["mean"],)

    return along_series(series_readings_arrays(spark, root), means, {"ewm": "double"})


def accelerating_wear(spark: SparkSession, root: str, span: float = 5.0, factor: float = 1.5) -> DataFrame:
    """Series that lately wear faster than over their whole life.

    Both rates are slopes of damage over 1,000 km; for the recent one, readings
    weigh less the older they are.
    """
    def rates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for series in batches:
            rows = []
            for mileage, damage in zip(series["mileage"], series["damage"]):
                m, d = np.array(mileage, dtype=float), np.array(damage, dtype=float)
                usable = np.isfinite(m) & np.isfinite(d)
                rows.append((int(usable.sum()), *wear_rates(m[usable], d[usable], 2.0 / (span + 1.0))))
            made = pd.DataFrame(rows, columns=["n", "recent_rate", "life_rate"], index=series.index)
            yield pd.concat([series[SERIES], made], axis=1).dropna(subset=["life_rate"])

    found = series_readings_arrays(spark, root).select(*SERIES, "mileage", "damage").mapInPandas(
        rates, "damage_id string, damage_type_id long, n long, recent_rate double, life_rate double")
    faster = (F.col("life_rate") > 0) & (F.col("recent_rate") > F.lit(float(factor)) * F.col("life_rate"))
    return found.withColumn("accelerating", faster)


def wear_rates(mileage: np.ndarray, damage: np.ndarray, alpha: float) -> tuple[float, float]:
    """Damage per 1,000 km at the end of a series and over all of it; NaN if the distance never changes."""
    if len(mileage) == 0 or mileage.min() == mileage.max():
        return math.nan, math.nan
    if damage.min() == damage.max():
        return 0.0, 0.0
    slopes = []
    for fade in (alpha, 0.0):
        moments = weighted_moments(mileage, damage, fade)
        slope = 1000 * moments["cov"][-1] / moments["var"][-1] if moments["var"][-1] > 0 else 0.0
        slopes.append(0.0 if abs(slope) <= 1e-9 else slope)
    return slopes[0], slopes[1]


def wear_density(spark: SparkSession, root: str, width: float = 5000.0, height: float = 0.5) -> DataFrame:
    """How readings spread over distance and damage, per damage type; every series weighs the same."""
    finite = lambda c: c.isNotNull() & (F.abs(c) < float("inf"))
    points = F.filter(F.arrays_zip("mileage", "damage"), lambda p: finite(p["mileage"]) & finite(p["damage"]))
    readings = series_readings_arrays(spark, root).select("damage_type_id", points.alias("p")).select(
        "damage_type_id", (1 / F.nullif(F.size("p"), F.lit(0))).alias("w"), F.inline("p"))
    cells = A.cell_density(readings, ["damage_type_id"], {"km": ("mileage", width), "level": ("damage", height)}, F.col("w"))
    return cells.withColumnRenamed("count", "readings")


def threshold_study(spark: SparkSession, root: str, thresholds=(500.0, 1000.0, 2000.0, 5000.0)) -> DataFrame:
    """Projections that each distance threshold would have cost so far, and how far behind they would have been.

    Each history is replayed in its own row.
    """
    driven = F.filter("mileage", lambda m: m.isNotNull() & (F.abs(m) < float("inf")))
    states = lambda start, n, lag: F.struct(start.alias("start"), n.alias("n"), lag.alias("lag"))

    def step(s: Column, m: Column) -> Column:
        due = m - s["start"] > F.col("threshold")
        start = F.when(due, m).otherwise(s["start"])
        return states(start, s["n"] + due.cast("long"), s["lag"] + m - start)

    chosen = sorted({float(t) for t in thresholds})
    replayed = series_readings_arrays(spark, root).select(driven.alias("m")).where(F.size("m") > 0).withColumn(
        "threshold", F.explode(F.array(*[F.lit(t) for t in chosen]))
    ).select("threshold", F.size("m").alias("size"), F.aggregate(
        "m", states(F.lit(0.0), F.lit(0).cast("long"), F.lit(0.0)), step).alias("s"))
    costs = replayed.groupBy("threshold").agg(
        F.count(F.lit(1)).alias("series"), F.sum("s.n").alias("projections"), F.count_if(F.col("s.n") == 0).alias("never"),
        (F.sum("s.lag") / F.sum("size")).alias("mean_lag"))
    every = spark.createDataFrame([(t,) for t in chosen], "threshold double")
    counts = ["series", "projections", "never"]
    return every.join(costs, "threshold", "left").fillna(0, subset=counts).select("threshold", *counts, "mean_lag")


def along_series(arrays: DataFrame, fn: Callable[[Sequence], Sequence[list]], columns: dict[str, str]) -> DataFrame:
    """One row per reading with new ``columns`` (name to type), which ``fn`` makes from a series' damage values.

    Series lie in one row each, so nothing is shuffled.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for series in batches:
            made = [fn(values.tolist()) for values in series["damage"]]
            yield series[["damage_id", "damage_type_id"]].assign(
                **{name: pd.Series([m[i] for m in made], index=series.index, dtype=object) for i, name in enumerate(columns)})

    schema = ", ".join(["damage_id string", "damage_type_id long", *[f"{n} array<{t}>" for n, t in columns.items()]])
    made = arrays.select("damage_id", "damage_type_id", "damage").mapInPandas(run, schema)
    clean = {n: F.transform(n, lambda x: F.when(~F.isnan(x), x)) for n, t in columns.items() if t == "double"}
    return explode_arrays(made.withColumns(clean), list(columns))


def rolling_damage_quantiles(spark: SparkSession, root: str, rows: int = 10) -> DataFrame:
    """Median and 90th percentile of damage over the last ``rows`` readings of each series."""
    return along_series(series_readings_arrays(spark, root), lambda damage: rolling_quantiles(damage, rows, (0.5, 0.9)),
                        {"median": "double", "p90": "double"})


def clean_damage_spikes(spark: SparkSession, root: str, k: int = 5, limit: float = 3.0) -> DataFrame:
    """Single wrong readings, found and replaced by the median of the ``k`` readings on either side."""
    return along_series(series_readings_arrays(spark, root), lambda damage: spikes(damage, k, limit),
                        {"median": "double", "spike": "boolean", "cleaned": "double"})


def damage_ohlc_by_band(spark: SparkSession, root: str, band_km: float = 10000.0) -> DataFrame:
    """Open, high, low and close damage per series and distance band."""
    r = ordered_readings(spark, root).where(F.col("mileage").isNotNull())
    banded = r.withColumn("band", F.floor(F.col("mileage") / F.lit(band_km)).cast("bigint"))
    return A.ohlc(banded, [*SERIES, "band"], "damage", "pos")


def damage_rate_per_1000km(spark: SparkSession, root: str) -> DataFrame:
    """Damage growth per 1,000 km between the first and last complete readings."""
    r = ordered_readings(spark, root)
    complete = F.col("mileage").isNotNull() & F.col("damage").isNotNull()
    key = F.when(complete, F.col("pos"))
    point = F.struct("mileage", "damage")
    ends = r.groupBy(*SERIES).agg(
        F.count(key).alias("_n"),
        F.min_by(point, key).alias("_a"),
        F.max_by(point, key).alias("_b"),
    )
    span = F.col("_b.mileage") - F.col("_a.mileage")
    rate = F.when((F.col("_n") >= 2) & (span != 0),
                  (F.col("_b.damage") - F.col("_a.damage")) / span * 1000)
    return ends.select(*SERIES, rate.alias("rate")).withColumn(
        "log_rate", F.when(F.col("rate") > 0, F.ln("rate"))
    )


def damage_distance_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Covariance, Pearson and Spearman correlation of damage with distance per type.

    A damage type spans a large share of all readings, so ranks come from a
    distributed sort rather than a per-type window.
    """
    r = series_readings(spark, root)
    pairs = r.where(F.col("mileage").isNotNull() & F.col("damage").isNotNull()).select(
        "damage_type_id", "mileage", "damage"
    )
    g = ["damage_type_id"]
    base = pairs.groupBy(*g).agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_samp("mileage", "damage").alias("_cov"),
        F.var_samp("mileage").alias("_vx"),
        F.var_samp("damage").alias("_vy"),
    ).withColumn("_r", F.try_divide(F.col("_cov"), F.sqrt(F.col("_vx") * F.col("_vy"))))
    ranked = A.rank_in_group(A.rank_in_group(pairs, g, "mileage", "_rx"), g, "damage", "_ry")
    spear = ranked.groupBy(*g).agg(
        F.try_divide(F.covar_samp("_rx", "_ry"),
                     F.sqrt(F.var_samp("_rx") * F.var_samp("_ry"))).alias("_s"))
    out = base.join(spear, g, "left")
    ok = (F.col("n") >= 2) & (F.col("_vx") > 0) & (F.col("_vy") > 0)
    return out.select(
        *g,
        "n",
        F.when(ok, F.col("_cov")).alias("cov"),
        F.when(ok, F.col("_r")).alias("pearson"),
        F.when(ok, F.col("_s")).alias("spearman"),
    )


# ------------------------------------------------------------ reference SQL

_R = SERIES_READINGS_SQL_CTE
_WIN = "PARTITION BY damage_id, damage_type_id ORDER BY pos"

ROLLING_DAMAGE_QUANTILES_SQL = SERIES_READINGS_SQL_CTE + """
SELECT damage_id, damage_type_id, pos, quantile_cont(damage, 0.5) OVER w AS median, quantile_cont(damage, 0.9) OVER w AS p90
FROM readings
WINDOW w AS (PARTITION BY damage_id, damage_type_id ORDER BY pos ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
"""

CLEAN_DAMAGE_SPIKES_SQL = SERIES_READINGS_SQL_CTE + """,
w AS (
  SELECT *, list(damage) OVER (PARTITION BY damage_id, damage_type_id ORDER BY pos
                               ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING) AS v
  FROM readings WHERE damage IS NOT NULL AND isfinite(damage)),
around AS (SELECT *, list_aggregate(v, 'median') AS mid FROM w),
found AS (SELECT *, abs(damage - mid) > 3 * 1.4826 * list_aggregate(list_transform(v, lambda x: abs(x - mid)), 'median') AS spike
          FROM around)
SELECT r.damage_id, r.damage_type_id, r.pos, mid AS median, coalesce(spike, false) AS spike,
       CASE WHEN spike THEN mid ELSE f.damage END AS cleaned
FROM readings r LEFT JOIN found f USING (damage_id, damage_type_id, pos)
"""

ACCELERATING_WEAR_SQL = SERIES_READINGS_SQL_CTE + """,
u AS (
  SELECT *, power(2 / 3, row_number() OVER (PARTITION BY damage_id, damage_type_id ORDER BY pos DESC) - 1) AS w
  FROM readings WHERE isfinite(mileage) AND isfinite(damage)),
c AS (
  SELECT *, sum(w * mileage) OVER g / sum(w) OVER g AS mm, sum(w * damage) OVER g / sum(w) OVER g AS md
  FROM u WINDOW g AS (PARTITION BY damage_id, damage_type_id)),
q AS (
  SELECT damage_id, damage_type_id, count(*) AS n,
         CASE WHEN min(damage) = max(damage) THEN 0
              ELSE 1000 * sum(w * (mileage - mm) * (damage - md)) / sum(w * (mileage - mm) * (mileage - mm)) END AS a,
         CASE WHEN min(damage) = max(damage) THEN 0 ELSE 1000 * covar_pop(damage, mileage) / var_pop(mileage) END AS b
  FROM c GROUP BY ALL HAVING min(mileage) < max(mileage)),
z AS (SELECT damage_id, damage_type_id, n, CASE WHEN abs(a) <= 1e-9 THEN 0 ELSE a END AS a,
             CASE WHEN abs(b) <= 1e-9 THEN 0 ELSE b END AS b FROM q)
SELECT damage_id, damage_type_id, n, a AS recent_rate, b AS life_rate, b > 0 AND a > 1.5 * b AS accelerating FROM z
"""

WEAR_DENSITY_SQL = SERIES_READINGS_SQL_CTE + """,
u AS (SELECT *, 1 / count(*) OVER (PARTITION BY damage_id, damage_type_id) AS w
      FROM readings WHERE isfinite(mileage) AND isfinite(damage)),
c AS (SELECT damage_type_id, floor(mileage / 5000) * 5000 AS km, floor(damage / 0.5) * 0.5 AS level, count(*) AS readings,
             sum(w) AS weight FROM u GROUP BY ALL)
SELECT *, weight / (sum(weight) OVER (PARTITION BY damage_type_id) * 5000 * 0.5) AS density FROM c
"""

CUMULATIVE_WEAR_SQL = _R + f"""
SELECT damage_id, damage_type_id, pos,
  CASE WHEN damage IS NOT NULL THEN max(damage) OVER w END AS cum_max,
  CASE WHEN damage IS NOT NULL THEN sum(damage) OVER w END AS cum_sum
FROM readings WINDOW w AS ({_WIN} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

READING_INCREMENTS_SQL = _R + f""",
f AS (SELECT *, last_value(damage IGNORE NULLS) OVER
        ({_WIN} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fd FROM readings),
g AS (SELECT *, lag(mileage) OVER ({_WIN}) AS pm, lag(damage) OVER ({_WIN}) AS pd,
             lag(fd) OVER ({_WIN}) AS pf FROM f)
SELECT damage_id, damage_type_id, pos, mileage - pm AS mileage_diff, damage - pd AS damage_diff,
  CASE WHEN fd IS NULL OR pf IS NULL THEN NULL
       WHEN pf <> 0 THEN fd / pf - 1
       WHEN fd > 0 THEN 'inf'::DOUBLE WHEN fd < 0 THEN '-inf'::DOUBLE ELSE 'nan'::DOUBLE END
    AS damage_pct
FROM g
"""

FILL_MISSING_DAMAGE_SQL = _R + f"""
SELECT damage_id, damage_type_id, pos,
  last_value(damage IGNORE NULLS) OVER
    ({_WIN} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS damage_ffill,
  first_value(damage IGNORE NULLS) OVER
    ({_WIN} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS damage_bfill
FROM readings
"""

INTERPOLATE_DAMAGE_SQL = _R + f""",
k AS (SELECT *, CASE WHEN mileage IS NOT NULL AND damage IS NOT NULL
                     THEN {{'x': mileage, 'y': damage}} END AS kp FROM readings),
n AS (SELECT *,
        last_value(kp IGNORE NULLS) OVER
          ({_WIN} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p0,
        first_value(kp IGNORE NULLS) OVER
          ({_WIN} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS p1
      FROM k)
SELECT damage_id, damage_type_id, pos,
  CASE WHEN damage IS NOT NULL THEN damage
       WHEN mileage IS NULL OR p0 IS NULL OR p1 IS NULL THEN NULL
       WHEN p1.x = p0.x THEN p0.y
       ELSE p0.y + (p1.y - p0.y) * (mileage - p0.x) / (p1.x - p0.x) END AS damage
FROM n
"""

ROLLING_DAMAGE_MEAN_SQL = _R + f"""
SELECT damage_id, damage_type_id, pos,
  CASE WHEN count(damage) OVER w >= 5 THEN avg(damage) OVER w END AS mean,
  CASE WHEN count(damage) OVER w >= 5 THEN stddev_samp(damage) OVER w END AS std,
  CASE WHEN count(damage) OVER w >= 5 THEN min(damage) OVER w END AS low,
  CASE WHEN count(damage) OVER w >= 5 THEN max(damage) OVER w END AS high
FROM readings WINDOW w AS ({_WIN} ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
"""

WEIGHTED_DAMAGE_SMOOTHING_SQL = _R + f""",
l AS (SELECT *, lag(damage, 4) OVER ({_WIN}) AS d4, lag(damage, 3) OVER ({_WIN}) AS d3,
             lag(damage, 2) OVER ({_WIN}) AS d2, lag(damage, 1) OVER ({_WIN}) AS d1 FROM readings)
SELECT damage_id, damage_type_id, pos,
  (d4 / 3.0 + d3 * 2.0 / 3.0 + d2 + d1 * 2.0 / 3.0 + damage / 3.0) / 3.0 AS smooth
FROM l
"""

EXPANDING_DAMAGE_STATS_SQL = _R + f"""
SELECT damage_id, damage_type_id, pos, count(damage) OVER w AS n,
  avg(damage) OVER w AS mean, max(damage) OVER w AS high,
  CASE WHEN count(damage) OVER w >= 2 THEN stddev_samp(damage) OVER w END AS std
FROM readings WINDOW w AS ({_WIN} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

DAMAGE_OHLC_BY_BAND_SQL = _R + """
SELECT damage_id, damage_type_id, CAST(floor(mileage / 10000) AS BIGINT) AS band,
  arg_min(damage, pos) FILTER (WHERE damage IS NOT NULL) AS open,
  max(damage) AS high, min(damage) AS low,
  arg_max(damage, pos) FILTER (WHERE damage IS NOT NULL) AS close
FROM readings WHERE mileage IS NOT NULL GROUP BY ALL
"""

DAMAGE_RATE_PER_1000KM_SQL = _R + """,
e AS (SELECT damage_id, damage_type_id,
        count(*) FILTER (WHERE mileage IS NOT NULL AND damage IS NOT NULL) AS n,
        arg_min({'m': mileage, 'd': damage}, pos)
          FILTER (WHERE mileage IS NOT NULL AND damage IS NOT NULL) AS a,
        arg_max({'m': mileage, 'd': damage}, pos)
          FILTER (WHERE mileage IS NOT NULL AND damage IS NOT NULL) AS b
      FROM readings GROUP BY ALL),
r AS (SELECT damage_id, damage_type_id,
        CASE WHEN n >= 2 AND b.m <> a.m THEN (b.d - a.d) / (b.m - a.m) * 1000 END AS rate FROM e)
SELECT damage_id, damage_type_id, rate, CASE WHEN rate > 0 THEN ln(rate) END AS log_rate FROM r
"""

DAMAGE_DISTANCE_CORRELATION_SQL = _R + """,
pairs AS (SELECT damage_type_id, mileage, damage FROM readings
          WHERE mileage IS NOT NULL AND damage IS NOT NULL),
r AS (SELECT damage_type_id, mileage, damage,
        rank() OVER (PARTITION BY damage_type_id ORDER BY mileage)
          + (count(*) OVER (PARTITION BY damage_type_id, mileage) - 1) / 2.0 AS rx,
        rank() OVER (PARTITION BY damage_type_id ORDER BY damage)
          + (count(*) OVER (PARTITION BY damage_type_id, damage) - 1) / 2.0 AS ry
      FROM pairs)
SELECT damage_type_id, count(*) AS n,
  CASE WHEN count(*) >= 2 AND var_samp(mileage) > 0 AND var_samp(damage) > 0
       THEN covar_samp(mileage, damage) END AS cov,
  CASE WHEN count(*) >= 2 AND var_samp(mileage) > 0 AND var_samp(damage) > 0
       THEN corr(mileage, damage) END AS pearson,
  CASE WHEN count(*) >= 2 AND var_samp(mileage) > 0 AND var_samp(damage) > 0
       THEN corr(rx, ry) END AS spearman
FROM r GROUP BY damage_type_id
"""


def series_health(spark: SparkSession, root: str) -> DataFrame:
    """Per series: gaps, monotone distance and where damage peaks and bottoms.

    ``any_missing`` is true when a damage value is missing; ``distance_rising``
    is true when every complete mileage is at least the one before (true for
    a single reading); ``peak_pos`` and ``low_pos`` are the first positions of
    the highest and lowest damage. Computed on the series arrays, no shuffle.
    """
    arrays = series_readings_arrays(spark, root).withColumn(
        "_m", F.filter(F.col("mileage"), lambda x: x.isNotNull()))
    m = F.col("_m")
    steps = F.greatest(F.size(m) - 1, F.lit(1))
    later, earlier = F.slice(m, 2, steps), F.slice(m, 1, steps)
    rising = F.when(F.size(m) < 2, F.lit(True)).otherwise(
        F.forall(F.zip_with(later, earlier, lambda b, a: b >= a), lambda ok: ok))
    d = F.col("damage")
    return arrays.select(
        "damage_id", "damage_type_id",
        F.exists(d, lambda x: x.isNull()).alias("any_missing"),
        rising.alias("distance_rising"),
        F.when(F.array_max(d).isNotNull(), F.array_position(d, F.array_max(d))).cast("int")
        .alias("peak_pos"),
        F.when(F.array_min(d).isNotNull(), F.array_position(d, F.array_min(d))).cast("int")
        .alias("low_pos"),
    )

ROLLING_DAMAGE_DISTANCE_CORR_SQL = _R + f""",
complete AS (
  SELECT *, CASE WHEN mileage IS NOT NULL AND damage IS NOT NULL THEN mileage END AS px,
         CASE WHEN mileage IS NOT NULL AND damage IS NOT NULL THEN damage END AS py
  FROM readings)
SELECT damage_id, damage_type_id, pos,
  CASE WHEN count(px) OVER w >= 10 AND max(px) OVER w > min(px) OVER w
        AND max(py) OVER w > min(py) OVER w
       THEN covar_samp(px, py) OVER w / (stddev_samp(px) OVER w * stddev_samp(py) OVER w) END AS corr,
  CASE WHEN count(px) OVER w >= 10 AND max(px) OVER w > min(px) OVER w
        AND max(py) OVER w > min(py) OVER w
       THEN covar_samp(px, py) OVER w END AS cov
FROM complete WINDOW w AS ({_WIN} ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
"""

SERIES_HEALTH_SQL = _R + """,
a AS (SELECT damage_id, damage_type_id, list(damage ORDER BY pos) AS d,
             list(mileage ORDER BY pos) FILTER (WHERE mileage IS NOT NULL) AS m
      FROM readings GROUP BY ALL)
SELECT damage_id, damage_type_id,
       len(list_filter(d, lambda x: x IS NULL)) > 0 AS any_missing,
       CASE WHEN coalesce(len(m), 0) < 2 THEN true
            ELSE list_bool_and(list_transform(range(2, len(m) + 1), lambda i: m[i] >= m[i - 1]))
       END AS distance_rising,
       CASE WHEN list_max(d) IS NOT NULL THEN CAST(list_position(d, list_max(d)) AS INTEGER) END
         AS peak_pos,
       CASE WHEN list_min(d) IS NOT NULL THEN CAST(list_position(d, list_min(d)) AS INTEGER) END
         AS low_pos
FROM a
"""
