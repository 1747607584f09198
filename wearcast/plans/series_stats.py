"""Statistics of the latest reading of every series.

The inputs are the prepared series reduced to ``last_mileage`` and
``last_damage`` before the joins (:func:`wearcast.plans.series.series_endpoints`),
so no history arrays cross a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wearcast.operators import aggregates as A
from wearcast.operators import ordering as O
from wearcast.operators import reshape as H
from wearcast.plans.series import SERIES_SQL_CTE, series_endpoints
from wearcast.sources import tables

def typed_endpoints(spark: SparkSession, root: str) -> DataFrame:
    return series_endpoints(spark, root).where(F.col("damage_type_id").isNotNull())


def _counts_per_type(spark, root):
    return typed_endpoints(spark, root).groupBy("damage_type_id").agg(
        F.count(A.clean(F.col("last_mileage"))).alias("n")
    )


def mileage_dispersion_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Variance, deviation, standard error and mean absolute deviation of last mileage."""
    return A.dispersion(typed_endpoints(spark, root), ["damage_type_id"], "last_mileage")


def damage_shape_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Bias-corrected skewness and excess kurtosis of last mileage per type."""
    return A.shape(typed_endpoints(spark, root), ["damage_type_id"], "last_mileage")


def mileage_quantiles_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Exact median and 90th percentile of last mileage per damage type."""
    ends = typed_endpoints(spark, root)
    q = A.exact_quantiles(ends, ["damage_type_id"], "last_mileage", {"median": 0.5, "p90": 0.9})
    return _counts_per_type(spark, root).join(q, "damage_type_id", "left").select(
        "damage_type_id", "n", "median", "p90"
    )


def describe_last_mileage(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, deviation, extremes and quartiles of last mileage per type."""
    ends = typed_endpoints(spark, root)
    x = A.clean(F.col("last_mileage"))
    base = ends.groupBy("damage_type_id").agg(
        F.count(x).alias("count"),
        F.avg(x).alias("mean"),
        F.stddev_samp(x).alias("std"),
        F.min(x).alias("min"),
        F.max(x).alias("max"),
    )
    q = A.exact_quantiles(ends, ["damage_type_id"], "last_mileage",
                          {"q25": 0.25, "q50": 0.5, "q75": 0.75})
    out = base.join(q, "damage_type_id", "left")
    return out.select(
        "damage_type_id", "count", "mean",
        F.when(F.col("count") >= 2, F.col("std")).alias("std"),
        "min", "q25", "q50", "q75", "max",
    )


def approx_mileage_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """One-pass approximate median, 90th and 99th percentile of last mileage.

    ``percentile_approx`` keeps a mergeable sketch per partition, so memory
    is bounded whatever the group size; rank error is about 1 / accuracy.
    """
    ends = typed_endpoints(spark, root).where(A.clean(F.col("last_mileage")).isNotNull())
    qs = F.percentile_approx("last_mileage", [0.5, 0.9, 0.99], accuracy)
    agg = ends.groupBy("damage_type_id").agg(F.count(F.lit(1)).alias("n"), qs.alias("_q"))
    return agg.select(
        "damage_type_id", "n",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def damage_stats_by_component_type(spark: SparkSession, root: str) -> DataFrame:
    """Count, sum, extremes and mean of last damage per component and damage type."""
    ends = typed_endpoints(spark, root)
    d = A.clean(F.col("last_damage"))
    return ends.groupBy("component_type_id", "damage_type_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(d).alias("n"),
        F.coalesce(F.sum(d), F.lit(0.0)).alias("total"),
        F.min(d).alias("low"),
        F.max(d).alias("high"),
        F.avg(d).alias("mean"),
    )


def type_grid_counts(spark: SparkSession, root: str) -> DataFrame:
    """Series per component type and damage type, every combination listed.

    The distinct damage types are gathered by an aggregate and exploded onto
    the component types, so the grid needs no cross join.
    """
    ends = typed_endpoints(spark, root)
    types = ends.agg(F.sort_array(F.collect_set("damage_type_id"))).scalar()
    kinds = tables.read_table(spark, root, "component_types").select("component_type_id")
    grid = kinds.select("component_type_id", F.explode(types).alias("damage_type_id"))
    counts = ends.groupBy("component_type_id", "damage_type_id").agg(
        F.count(F.lit(1)).alias("series")
    )
    return grid.join(counts, ["component_type_id", "damage_type_id"], "left").fillna(
        0, subset=["series"]
    )


def distinct_types_per_vehicle(spark: SparkSession, root: str) -> DataFrame:
    """Number and sorted list of distinct damage types per vehicle."""
    ends = series_endpoints(spark, root)
    return ends.groupBy("vehicle_id").agg(
        F.count_distinct("damage_type_id").alias("n_types"),
        F.array_sort(F.collect_set("damage_type_id")).alias("types"),
    )


def worst_component_per_vehicle(spark: SparkSession, root: str) -> DataFrame:
    """The series with the highest last damage on each vehicle (ties: smallest ids)."""
    ends = series_endpoints(spark, root).withColumn("last_damage", A.clean(F.col("last_damage")))
    ends = ends.where(F.col("last_damage").isNotNull())
    pick = F.min_by(
        F.struct("damage_id", "damage_type_id", "last_damage"),
        F.struct((-F.col("last_damage")).alias("d"), "damage_id", "damage_type_id"),
    )
    return ends.groupBy("vehicle_id").agg(pick.alias("w")).select("vehicle_id", "w.*")


def vehicles_with_many_series(spark: SparkSession, root: str, minimum: int = 5) -> DataFrame:
    """All series rows of vehicles that track at least ``minimum`` series."""
    ends = series_endpoints(spark, root).select("vehicle_id", "damage_id", "damage_type_id")
    return A.keep_groups(ends, ["vehicle_id"], lambda n: n >= minimum)


def last_mileage_histogram(spark: SparkSession, root: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram of the last mileage of all series."""
    return A.equal_width_histogram(series_endpoints(spark, root), "last_mileage", bins)


def last_damage_wide(spark: SparkSession, root: str, types=range(1, 7)) -> DataFrame:
    """One row per document with the last damage of each type as a column."""
    docs = tables.damage_documents(spark, root)
    cols = [
        F.try_element_at(
            F.try_element_at(F.col("damages"), F.lit(str(t)))["damage"], F.lit(-1)
        ).alias(f"type_{t}")
        for t in types
    ]
    return docs.select(F.col("_id").alias("damage_id"), *cols)


# Severity edges of the latest damage value.
SEVERITY_EDGES = [0.0, 0.5, 1.0, 2.0, 5.0, float("inf")]


def damage_bins(spark: SparkSession, root: str) -> DataFrame:
    """Latest damage of each series in fixed right-closed severity bins."""
    ends = series_endpoints(spark, root)
    return ends.select(
        "damage_id", "damage_type_id", "last_damage",
        H.cut(F.col("last_damage"), SEVERITY_EDGES).alias("bin"),
    )


def last_mileage_quartile_bins(spark: SparkSession, root: str) -> DataFrame:
    """Series in four groups by exact quartiles of last mileage, ties together."""
    ends = series_endpoints(spark, root)
    qs = {"e0": 0.0, "e1": 0.25, "e2": 0.5, "e3": 0.75, "e4": 1.0}
    row = A.exact_quantiles(ends.withColumn("_all", F.lit(0)), ["_all"], "last_mileage", qs).first()
    if row is None:
        edges = []
    else:
        edges = sorted({row[k] for k in qs})
    binned = H.cut(F.col("last_mileage"), edges) if len(edges) >= 2 else F.when(
        F.col("last_mileage") == F.lit(edges[0] if edges else None), F.lit(0)
    )
    return ends.select("damage_id", "damage_type_id", "last_mileage", binned.cast("int").alias("bin"))


def rank_components_by_damage(spark: SparkSession, root: str) -> DataFrame:
    """Average ranks of series within each vehicle by last damage, highest first."""
    ends = series_endpoints(spark, root).withColumn("last_damage", A.clean(F.col("last_damage")))
    by_vehicle = Window.partitionBy("vehicle_id")
    ordered = by_vehicle.orderBy(F.desc_nulls_last("last_damage"))
    ties = Window.partitionBy("vehicle_id", "last_damage")
    rank = F.rank().over(ordered) + (F.count(F.lit(1)).over(ties) - 1) / 2.0
    valid = F.col("last_damage").isNotNull()
    out = ends.select(
        "vehicle_id", "damage_id", "damage_type_id", "last_damage",
        F.when(valid, rank).cast("double").alias("rank"),
        F.count("last_damage").over(by_vehicle).alias("_n"),
    )
    return out.withColumn("pct", F.col("rank") / F.col("_n")).drop("_n")


def top_damaged_series(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` series with the highest last damage, plus every tie at the cut."""
    ends = series_endpoints(spark, root).withColumn("last_damage", A.clean(F.col("last_damage")))
    distinct = ends.where(F.col("last_damage").isNotNull()).select(
        "damage_id", "damage_type_id", "last_damage"
    ).distinct()
    return O.top_with_ties(distinct, "last_damage", k)


def vehicle_component_counts(spark: SparkSession, root: str) -> DataFrame:
    """Installed components, components with history, and documents per vehicle."""
    vehicles = tables.vehicles_positional(spark, root).select("vehicle_id")
    comps = tables.components_positional(spark, root)
    docs = tables.damage_documents(spark, root).groupBy("component_type_vehicle_id").agg(
        F.count(F.lit(1)).alias("_docs")
    )
    per_comp = comps.join(docs, "component_type_vehicle_id", "left")
    per_vehicle = per_comp.where(F.col("vehicle_id").isNotNull()).groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("components"),
        F.count("_docs").alias("with_history"),
        F.coalesce(F.sum("_docs"), F.lit(0)).alias("documents"),
    )
    return vehicles.join(per_vehicle, "vehicle_id", "left").fillna(
        0, subset=["components", "with_history", "documents"]
    )




# ------------------------------------------------------------ reference SQL

_BASE = SERIES_SQL_CTE

_TYPED = _BASE + """,
x AS (SELECT damage_type_id, last_mileage AS v FROM endpoints WHERE damage_type_id IS NOT NULL),
mu AS (SELECT damage_type_id, avg(v) AS mu, count(v) AS n FROM x GROUP BY 1),
mom AS (
  SELECT x.damage_type_id, any_value(mu.n) AS n,
         avg(power(v - mu.mu, 2)) AS m2, avg(power(v - mu.mu, 3)) AS m3,
         avg(power(v - mu.mu, 4)) AS m4, avg(abs(v - mu.mu)) AS mad,
         var_samp(v) AS var
  FROM x JOIN mu USING (damage_type_id) GROUP BY x.damage_type_id)
"""

MILEAGE_DISPERSION_BY_TYPE_SQL = _TYPED + """
SELECT damage_type_id, n, CASE WHEN n >= 2 THEN var END AS var,
       CASE WHEN n >= 2 THEN sqrt(var) END AS std,
       CASE WHEN n >= 2 THEN sqrt(var) / sqrt(n) END AS sem,
       CASE WHEN n > 0 THEN mad END AS mad
FROM mom
"""

DAMAGE_SHAPE_BY_TYPE_SQL = _TYPED + """
SELECT damage_type_id, n,
       CASE WHEN n < 3 THEN NULL WHEN m2 = 0 THEN 0.0
            ELSE sqrt(n * (n - 1.0)) / (n - 2.0) * m3 / power(m2, 1.5) END AS skew,
       CASE WHEN n < 4 THEN NULL WHEN m2 = 0 THEN 0.0
            ELSE (n - 1.0) / ((n - 2.0) * (n - 3.0)) * ((n + 1.0) * m4 / (m2 * m2) - 3.0 * (n - 1.0))
       END AS kurt
FROM mom
"""

MILEAGE_QUANTILES_BY_TYPE_SQL = _BASE + """
SELECT damage_type_id, count(last_mileage) AS n,
       quantile_cont(last_mileage, 0.5) AS median, quantile_cont(last_mileage, 0.9) AS p90
FROM endpoints WHERE damage_type_id IS NOT NULL GROUP BY damage_type_id
"""

DESCRIBE_LAST_MILEAGE_SQL = _BASE + """
SELECT damage_type_id, count(last_mileage) AS count, avg(last_mileage) AS mean,
       stddev_samp(last_mileage) AS std, min(last_mileage) AS min,
       quantile_cont(last_mileage, 0.25) AS q25, quantile_cont(last_mileage, 0.5) AS q50,
       quantile_cont(last_mileage, 0.75) AS q75, max(last_mileage) AS max
FROM endpoints WHERE damage_type_id IS NOT NULL GROUP BY damage_type_id
"""

DAMAGE_STATS_BY_COMPONENT_TYPE_SQL = _BASE + """,
e AS (SELECT *, CASE WHEN isnan(last_damage) THEN NULL ELSE last_damage END AS d
      FROM endpoints WHERE damage_type_id IS NOT NULL)
SELECT component_type_id, damage_type_id, count(*) AS rows, count(d) AS n,
       coalesce(sum(d), 0.0) AS total, min(d) AS low, max(d) AS high, avg(d) AS mean
FROM e GROUP BY component_type_id, damage_type_id
"""

TYPE_GRID_COUNTS_SQL = _BASE + """,
t AS (SELECT DISTINCT damage_type_id FROM endpoints WHERE damage_type_id IS NOT NULL),
c AS (SELECT component_type_id, damage_type_id, count(*) AS series FROM endpoints
      WHERE damage_type_id IS NOT NULL GROUP BY ALL)
SELECT k.component_type_id, t.damage_type_id, coalesce(c.series, 0) AS series
FROM component_types k CROSS JOIN t
LEFT JOIN c ON c.component_type_id = k.component_type_id AND c.damage_type_id = t.damage_type_id
"""

DISTINCT_TYPES_PER_VEHICLE_SQL = _BASE + """
SELECT vehicle_id, count(DISTINCT damage_type_id) AS n_types,
       coalesce(list_sort(list(DISTINCT damage_type_id) FILTER (WHERE damage_type_id IS NOT NULL)),
                []::BIGINT[]) AS types
FROM endpoints GROUP BY vehicle_id
"""

WORST_COMPONENT_PER_VEHICLE_SQL = _BASE + """
SELECT vehicle_id, damage_id, damage_type_id, last_damage FROM (
  SELECT vehicle_id, damage_id, damage_type_id, last_damage,
         row_number() OVER (PARTITION BY vehicle_id
                            ORDER BY last_damage DESC, damage_id, damage_type_id) AS rn
  FROM endpoints WHERE last_damage IS NOT NULL AND NOT isnan(last_damage))
WHERE rn = 1
"""

VEHICLES_WITH_MANY_SERIES_SQL = _BASE + """
SELECT vehicle_id, damage_id, damage_type_id FROM (
  SELECT vehicle_id, damage_id, damage_type_id, count(*) OVER (PARTITION BY vehicle_id) AS k
  FROM endpoints)
WHERE k >= 5
"""

LAST_MILEAGE_HISTOGRAM_SQL = _BASE + """,
x AS (SELECT last_mileage AS v FROM endpoints WHERE last_mileage IS NOT NULL),
r AS (SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
             CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi FROM x),
e AS (SELECT CAST(range AS INTEGER) AS bin, lo + range * ((hi - lo) / 20) AS edge FROM range(20), r),
b AS (SELECT v, max(bin) AS bin FROM (SELECT DISTINCT v FROM x) JOIN e ON e.edge <= v GROUP BY v),
n AS (SELECT bin, count(*) AS k FROM x JOIN b USING (v) GROUP BY bin),
g AS (SELECT CAST(range AS INTEGER) AS bin FROM range(20))
SELECT g.bin, lo + g.bin * ((hi - lo) / 20) AS left_edge,
       CASE WHEN g.bin = 19 THEN hi ELSE lo + (g.bin + 1) * ((hi - lo) / 20) END AS right_edge,
       coalesce(n.k, 0) AS count
FROM g CROSS JOIN r LEFT JOIN n ON n.bin = g.bin
"""

LAST_DAMAGE_WIDE_SQL = """
SELECT _id AS damage_id,
       damages['1'].damage[-1] AS type_1, damages['2'].damage[-1] AS type_2,
       damages['3'].damage[-1] AS type_3, damages['4'].damage[-1] AS type_4,
       damages['5'].damage[-1] AS type_5, damages['6'].damage[-1] AS type_6
FROM component_damages
"""

DAMAGE_BINS_SQL = _BASE + """
SELECT damage_id, damage_type_id, last_damage,
       CASE WHEN last_damage IS NULL OR isnan(last_damage) OR last_damage < 0 THEN NULL
            WHEN last_damage <= 0.5 THEN 0 WHEN last_damage <= 1 THEN 1
            WHEN last_damage <= 2 THEN 2 WHEN last_damage <= 5 THEN 3 ELSE 4 END AS bin
FROM endpoints
"""

LAST_MILEAGE_QUARTILE_BINS_SQL = _BASE + """,
q AS (SELECT list_sort(list_distinct(quantile_cont(last_mileage, [0, 0.25, 0.5, 0.75, 1]))) AS u
      FROM endpoints WHERE last_mileage IS NOT NULL)
SELECT damage_id, damage_type_id, last_mileage,
       CASE WHEN last_mileage IS NULL THEN NULL
            ELSE CAST(len(list_filter(u[2:], lambda e: e < last_mileage)) AS INTEGER) END AS bin
FROM endpoints, q
"""

RANK_COMPONENTS_BY_DAMAGE_SQL = _BASE + """,
e AS (SELECT *, CASE WHEN isnan(last_damage) THEN NULL ELSE last_damage END AS d FROM endpoints)
SELECT vehicle_id, damage_id, damage_type_id, d AS last_damage,
       CASE WHEN d IS NOT NULL THEN
         rank() OVER (PARTITION BY vehicle_id ORDER BY d DESC NULLS LAST)
         + (count(*) OVER (PARTITION BY vehicle_id, d) - 1) / 2.0 END AS rank,
       CASE WHEN d IS NOT NULL THEN
         (rank() OVER (PARTITION BY vehicle_id ORDER BY d DESC NULLS LAST)
          + (count(*) OVER (PARTITION BY vehicle_id, d) - 1) / 2.0)
         / count(d) OVER (PARTITION BY vehicle_id) END AS pct
FROM e
"""

TOP_DAMAGED_SERIES_SQL = _BASE + """,
t AS (SELECT DISTINCT damage_id, damage_type_id, last_damage FROM endpoints
      WHERE last_damage IS NOT NULL AND NOT isnan(last_damage))
SELECT * FROM t
WHERE last_damage >= (SELECT min(last_damage) FROM
                        (SELECT last_damage FROM t ORDER BY last_damage DESC LIMIT 10))
"""

VEHICLE_COMPONENT_COUNTS_SQL = """
WITH d AS (SELECT component_type_vehicle_id, count(*) AS docs FROM component_damages GROUP BY 1),
per AS (SELECT c.vehicle_id, count(*) AS components, count(d.docs) AS with_history,
               coalesce(sum(d.docs), 0) AS documents
        FROM component_type_vehicle c LEFT JOIN d USING (component_type_vehicle_id)
        WHERE c.vehicle_id IS NOT NULL GROUP BY c.vehicle_id)
SELECT v.vehicle_id, coalesce(per.components, 0) AS components,
       coalesce(per.with_history, 0) AS with_history, coalesce(per.documents, 0) AS documents
FROM vehicles v LEFT JOIN per USING (vehicle_id)
"""


def last_damage_long(spark: SparkSession, root: str) -> DataFrame:
    """Last damage of every type a document holds, missing values left out."""
    entries = tables.damage_documents(spark, root).select(
        F.col("_id").alias("damage_id"), F.explode("damages").alias("type", "history"))
    return entries.select(
        "damage_id", F.col("type").cast("bigint").alias("damage_type_id"),
        F.try_element_at(F.col("history.damage"), F.lit(-1)).alias("last_damage"),
    ).where(F.col("last_damage").isNotNull())

LAST_DAMAGE_LONG_SQL = """
SELECT damage_id, damage_type_id, last_damage FROM (
  SELECT damage_id, CAST(e.key AS BIGINT) AS damage_type_id, e.value.damage[-1] AS last_damage
  FROM (SELECT _id AS damage_id, unnest(map_entries(damages)) AS e FROM component_damages))
WHERE last_damage IS NOT NULL
"""
