"""Wear of components against projections, limits and their peers in the fleet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wearcast.functions.arrays import has_null_or_nan
from wearcast.functions.stamps import DECODE_STAMP_SQL, decode_stamp
from wearcast.functions.temporal import WORKING_DAYS
from wearcast.operators.aggregates import exact_quantiles
from wearcast.operators.correlation import kendall
from wearcast.operators.joins import overlapping_pairs
from wearcast.operators.ordering import with_running_totals
from wearcast.operators.workdays import add_working_days
from wearcast.plans.jobs import YEARLY_HOLIDAYS
from wearcast.plans.readings import DAMAGE_RATE_PER_1000KM_SQL, damage_rate_per_1000km, ordered_readings
from wearcast.plans.series import SERIES_READINGS_SQL_CTE, series_readings
from wearcast.sources import tables

SERIES = ["damage_id", "damage_type_id"]


def is_usable_curve(results: Column) -> Column:
    """At least two complete points with strictly rising mileage."""
    m, d = results["mileage"], results["damage"]
    rising = F.forall(F.sequence(F.lit(1), F.size(m) - 1), lambda i: F.get(m, i) > F.get(m, i - 1))
    complete = (F.size(m) >= 2) & (F.size(m) == F.size(d)) & ~has_null_or_nan(m) & ~has_null_or_nan(d)
    return F.coalesce(F.when(complete, rising), F.lit(False))


def value_at(m: Column, d: Column, after: Column, x: Column) -> Column:
    """The curve at ``x``, on the line between points ``after - 1`` and ``after`` (from 0)."""
    x0, x1, y0, y1 = F.get(m, after - 1), F.get(m, after), F.get(d, after - 1), F.get(d, after)
    return y0 + (y1 - y0) * (x - x0) / (x1 - x0)


def complete_readings(readings: DataFrame) -> DataFrame:
    return readings.where(F.col("mileage").isNotNull() & F.col("damage").isNotNull())


def measured_projections(spark: SparkSession, root: str) -> DataFrame:
    """Every later reading that a stored curve reaches, with the curve and its damage there as ``projected``."""
    curves = tables.read_table(spark, root, "damage_outlooks").where(is_usable_curve(F.col("results"))).select(
        F.lower("damage_id").alias("_id"), F.col("damage_type_id").alias("_type"), "results").distinct()
    readings = complete_readings(series_readings(spark, root))
    m, d = F.col("results.mileage"), F.col("results.damage")
    pairs = readings.join(curves, (F.lower("damage_id") == F.col("_id")) & (F.col("damage_type_id") == F.col("_type"))).where(
        (F.col("mileage") > F.get(m, F.lit(0))) & (F.col("mileage") <= F.element_at(m, -1)))
    stepped = pairs.withColumn("step", F.size(F.filter(m, lambda x: x < F.col("mileage"))))
    return stepped.withColumn("projected", value_at(m, d, F.col("step"), F.col("mileage")))


def projection_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Error of stored projections against later readings, by damage type and curve point.

    ``step`` counts the curve's points below the reading's mileage, so the
    error's growth with distance can be read off.
    """
    errors = measured_projections(spark, root).select(
        "damage_type_id", "step", (F.col("projected") - F.col("damage")).alias("e"))
    return errors.groupBy("damage_type_id", "step").agg(
        F.count(F.lit(1)).alias("n"), F.avg("e").alias("bias"), F.avg(F.abs("e")).alias("mae"),
        F.sqrt(F.avg(F.col("e") * F.col("e"))).alias("rmse"))


def projection_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Whether projections order components by wear as it was measured: Kendall's correlation per damage type.

    Each curve counts once, where it meets the last reading that it reaches.
    """
    last = measured_projections(spark, root).groupBy("_id", "damage_type_id", "results").agg(
        F.max_by(F.struct("projected", "damage"), "pos").alias("p"))
    return kendall(last.select("damage_type_id", "p.projected", "p.damage"), ["damage_type_id"], "projected", "damage")


def workshop_dates(spark: SparkSession, root: str, lead: int = 10, horizon: int = 365, days=WORKING_DAYS,
                   holidays=YEARLY_HOLIDAYS) -> DataFrame:
    """When to book each installed component into the workshop, ``lead`` working days before its wear limit.

    The date of the limit follows from the distance left and the distance the
    vehicle drove per day while the damage document was kept.
    """
    known = F.filter("mileages", lambda x: x.isNotNull() & ~F.isnan(x))
    kept_days = F.timestamp_diff("MICROSECOND", "created_at", "updated_at") / F.lit(86_400e6)
    driven = tables.damage_documents(spark, root).where(F.col("updated_at").isNotNull()).select(
        F.col("_id").alias("damage_id"), F.to_date("updated_at").alias("_from"),
        F.try_divide(F.try_element_at(known, F.lit(-1)) - F.try_element_at(known, F.lit(1)), kept_days).alias("_daily"))
    left = F.when(F.col("remaining_km") <= 0, F.lit(0.0)).when(
        (F.col("_daily") > 0) & (F.col("_daily") < float("inf")), F.floor(F.col("remaining_km") / F.col("_daily")))
    limits = service_plan(spark, root).where(F.col("remaining_km").isNotNull()).join(driven, "damage_id").withColumn(
        "_left", left).where(F.col("_left") <= horizon)
    earliest = limits.groupBy("component_type_vehicle_id", "vehicle_id", "user_id").agg(
        F.min(F.date_add("_from", F.col("_left").cast("int"))).alias("limit_date")).checkpoint()
    return add_working_days(earliest, "limit_date", -lead, "book_by", days, holidays).select(
        "component_type_vehicle_id", "vehicle_id", "user_id", "limit_date", "book_by")


def installed_projections(spark: SparkSession, root: str) -> DataFrame:
    """Series of components still installed, each with its newest usable projection."""
    docs = tables.damage_documents(spark, root).select(
        F.col("_id").alias("damage_id"), "component_type_vehicle_id",
        F.explode(F.array_distinct(F.array_compact("damages_types"))).alias("damage_type_id"),
        F.try_element_at(F.filter("mileages", lambda x: x.isNotNull() & ~F.isnan(x)), F.lit(-1)).alias("current_km"))
    installed = tables.read_table(spark, root, "component_type_vehicle").where(F.col("removed_at").isNull()).select(
        "component_type_vehicle_id", "vehicle_id")
    vehicles = tables.read_table(spark, root, "vehicles").select("vehicle_id", "user_id")
    outlooks = tables.read_table(spark, root, "damage_outlooks").withColumn("_stamp", decode_stamp(F.col("update_date_at")))
    newest = outlooks.where(is_usable_curve(F.col("results")) & F.col("_stamp").isNotNull()).groupBy(
        F.lower("damage_id").alias("_id"), F.col("damage_type_id").alias("_type")).agg(
        F.max_by("results", F.struct("_stamp", "_id")).alias("results"))
    series = docs.join(installed, "component_type_vehicle_id").join(vehicles, "vehicle_id")
    return series.join(newest, (F.lower("damage_id") == F.col("_id")) & (F.col("damage_type_id") == F.col("_type"))).select(
        "user_id", "vehicle_id", "component_type_vehicle_id", *SERIES, "current_km", "results")


def service_plan(spark: SparkSession, root: str, limit: float = 2.0) -> DataFrame:
    """Distance left until each installed component's projection reaches the wear limit."""
    m, d = F.col("results.mileage"), F.col("results.damage")
    reached = F.array_position(F.transform(d, lambda y: y >= F.lit(float(limit))), F.lit(True)).cast("int") - 1
    planned = installed_projections(spark, root).withColumn("_at", reached)
    x0, x1 = F.get(m, F.col("_at") - 1), F.get(m, F.col("_at"))
    y0, y1 = F.get(d, F.col("_at") - 1), F.get(d, F.col("_at"))
    crossing = F.when(F.col("_at") == 0, x1).when(F.col("_at") > 0, x0 + (F.lit(float(limit)) - y0) * (x1 - x0) / (y1 - y0))
    return planned.withColumn("limit_km", crossing).select(
        "user_id", "vehicle_id", "component_type_vehicle_id", *SERIES, "current_km", "limit_km",
        (F.col("limit_km") - F.col("current_km")).alias("remaining_km"))


def wear_chart(spark: SparkSession, root: str) -> DataFrame:
    """Measured and projected damage of installed components on one distance axis, without gaps."""
    planned = installed_projections(spark, root)
    points = planned.select(*SERIES, F.inline(F.arrays_zip(
        F.col("results.mileage").alias("mileage"), F.col("results.damage").alias("p"))))
    no_value = F.lit(None).cast("double")
    projected = points.select(*SERIES, "mileage", no_value.alias("m"), "p", F.lit(None).cast("int").alias("pos"))
    measured = complete_readings(series_readings(spark, root)).join(planned.select(*SERIES), SERIES, "left_semi").select(
        *SERIES, "mileage", F.col("damage").alias("m"), no_value.alias("p"), "pos")
    joined = measured.unionByName(projected).groupBy(*SERIES, "mileage").agg(
        F.max_by("m", "pos").alias("_m"), F.max("p").alias("_p"))
    so_far = Window.partitionBy(*SERIES).orderBy("mileage").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    source = F.when(F.col("_p").isNull(), "measured").when(F.col("_m").isNull(), "projected").otherwise("both")
    return joined.select(*SERIES, "mileage", F.last("_m", ignorenulls=True).over(so_far).alias("measured"),
                         F.last("_p", ignorenulls=True).over(so_far).alias("projected"), source.alias("source"))


def components_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Component type and vehicle of every damage document whose component is known."""
    docs = tables.damage_documents(spark, root).select(F.col("_id").alias("damage_id"), "component_type_vehicle_id")
    components = tables.read_table(spark, root, "component_type_vehicle").select(
        "component_type_vehicle_id", "component_type_id", "vehicle_id")
    return docs.join(components, "component_type_vehicle_id").drop("component_type_vehicle_id")


def fleet_wear_curve(spark: SparkSession, root: str, band_km: float = 1000.0, carry: int = 3) -> DataFrame:
    """Typical damage per component type, damage type and distance band.

    A series counts with its last reading in a band; a band without readings
    takes the value of the nearest band below, at most ``carry`` bands down.
    """
    readings = complete_readings(ordered_readings(spark, root))
    values = readings.withColumn("band", F.floor(F.col("mileage") / F.lit(band_km)).cast("bigint")).groupBy(
        *SERIES, "band").agg(F.max_by("damage", "pos").alias("v"))
    following = F.lead("band").over(Window.partitionBy(*SERIES).orderBy("band"))
    spread = values.withColumn("_last", F.least(F.coalesce(following - 1, F.col("band")), F.col("band") + carry)).select(
        *SERIES, F.explode(F.sequence("band", "_last")).alias("_b"), "band", "v")
    group = ["component_type_id", "damage_type_id", "band"]
    typed = spread.select(*SERIES, F.col("_b").alias("band"), (F.col("_b") > F.col("band")).alias("_carried"), "v").join(
        components_of_documents(spark, root), "damage_id")
    stats = typed.groupBy(*group).agg(F.count(F.lit(1)).alias("series"), F.count_if("_carried").alias("filled"),
                                      F.avg("v").alias("mean"))
    ranks = exact_quantiles(typed, group, "v", {"median": 0.5, "p90": 0.9})
    return stats.join(ranks, group).select(*group, "series", "filled", "mean", "median", "p90")


def peer_wear_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """Each series' wear rate with its place among all series of its component and damage type."""
    group = ["component_type_id", "damage_type_id"]
    rated = damage_rate_per_1000km(spark, root).where(F.col("rate").isNotNull()).join(
        components_of_documents(spark, root), "damage_id")
    # Equal rates are one row here, however many series share them.
    distinct = rated.groupBy(*group, "rate").agg(F.count(F.lit(1)).alias("_same"))
    totals = with_running_totals(distinct, [*group, F.desc("rate")], {"_upto": F.col("_same"), "_levels": F.lit(1)})
    per_group = totals.groupBy(*group).agg(
        F.sum("_same").alias("peers"), F.min(F.col("_upto") - F.col("_same")).alias("_before"),
        (F.min("_levels") - 1).alias("_levels_before"))
    placed = totals.join(per_group, group).select(
        *group, "rate", "peers", (F.col("_upto") - F.col("_same") - F.col("_before") + 1).alias("place"),
        (F.col("_levels") - F.col("_levels_before")).cast("bigint").alias("level"))
    medians = exact_quantiles(rated, group, "rate", {"peer_median": 0.5})
    return rated.join(placed, [*group, "rate"]).join(medians, group).select(
        *SERIES, "component_type_id", "vehicle_id", "rate", "peers", "place", "level", "peer_median")


def overlapping_installations(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of components of one type recorded in the same vehicle at the same time."""
    installed = tables.read_table(spark, root, "component_type_vehicle")
    return overlapping_pairs(installed, ["vehicle_id", "component_type_id"], "component_type_vehicle_id",
                             "installed_at", "removed_at")


# ------------------------------------------------------------ reference SQL

USABLE_CURVES_SQL = """
u AS (
  SELECT _id, lower(damage_id) AS id, damage_type_id AS t, update_date_at,
         results, results.mileage AS m, results.damage AS d
  FROM damage_outlooks
  WHERE len(results.mileage) >= 2 AND len(results.mileage) = len(results.damage)
    AND len(list_filter(results.mileage, lambda x: x IS NULL OR isnan(x))) = 0
    AND len(list_filter(results.damage, lambda x: x IS NULL OR isnan(x))) = 0
    AND len(list_filter(range(2, len(results.mileage) + 1),
                        lambda i: results.mileage[i] <= results.mileage[i - 1])) = 0)
"""

PROJECTION_ACCURACY_SQL = SERIES_READINGS_SQL_CTE + "," + USABLE_CURVES_SQL + """,
curves AS (SELECT DISTINCT id, t, m, d FROM u),
pairs AS (
  SELECT r.damage_type_id, r.mileage AS x, r.damage AS y, m, d,
         CAST(len(list_filter(m, lambda k: k < r.mileage)) AS INTEGER) AS step
  FROM readings r JOIN curves c ON lower(r.damage_id) = c.id AND r.damage_type_id = c.t
  WHERE r.mileage > m[1] AND r.mileage <= m[-1] AND r.damage IS NOT NULL),
errors AS (SELECT damage_type_id, step,
             d[step] + (d[step + 1] - d[step]) * (x - m[step]) / (m[step + 1] - m[step]) - y AS e FROM pairs)
SELECT damage_type_id, step, count(*) AS n, avg(e) AS bias, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse
FROM errors GROUP BY ALL
"""

INSTALLED_PROJECTIONS_SQL = USABLE_CURVES_SQL + """,
stamped AS (SELECT *, """ + DECODE_STAMP_SQL.format(col="update_date_at") + """ AS stamp FROM u),
newest AS (SELECT id, t, arg_max({'m': m, 'd': d}, {'s': stamp, 'i': _id}) AS c
           FROM stamped WHERE stamp IS NOT NULL GROUP BY id, t),
k AS (
  SELECT DISTINCT v.user_id, v.vehicle_id, i.component_type_vehicle_id, q.damage_id, q.damage_type_id,
         list_filter(q.mileages, lambda x: x IS NOT NULL AND NOT isnan(x))[-1] AS current_km, n.c.m AS m, n.c.d AS d
  FROM (SELECT _id AS damage_id, component_type_vehicle_id, mileages, unnest(damages_types) AS damage_type_id
        FROM component_damages) q
  JOIN component_type_vehicle i ON i.component_type_vehicle_id = q.component_type_vehicle_id AND i.removed_at IS NULL
  JOIN vehicles v ON v.vehicle_id = i.vehicle_id
  JOIN newest n ON n.id = lower(q.damage_id) AND n.t = q.damage_type_id)
"""

SERVICE_PLAN_SQL = "WITH " + INSTALLED_PROJECTIONS_SQL + """,
a AS (SELECT *, list_position(list_transform(d, lambda y: y >= 2.0), true) AS i FROM k),
l AS (SELECT *, CASE WHEN i = 1 THEN m[1]
                     WHEN i > 1 THEN m[i - 1] + (2.0 - d[i - 1]) * (m[i] - m[i - 1]) / (d[i] - d[i - 1]) END AS limit_km FROM a)
SELECT user_id, vehicle_id, component_type_vehicle_id, damage_id, damage_type_id, current_km, limit_km,
       limit_km - current_km AS remaining_km
FROM l
"""

WORKSHOP_DATES_SQL = "WITH plan AS (" + SERVICE_PLAN_SQL + """),
e AS (
  SELECT _id, CAST(updated_at AS DATE) AS day, list_filter(mileages, lambda x: x IS NOT NULL AND NOT isnan(x)) AS m,
         date_diff('microsecond', created_at, updated_at) / 86400e6 AS days
  FROM component_damages WHERE updated_at IS NOT NULL),
s AS (SELECT *, CASE WHEN days <> 0 THEN (m[-1] - m[1]) / days END AS daily FROM e),
l AS (
  SELECT p.*, s.day, CASE WHEN remaining_km <= 0 THEN 0 WHEN daily > 0 AND isfinite(daily) THEN floor(remaining_km / daily) END AS n
  FROM plan p JOIN s ON s._id = p.damage_id WHERE remaining_km IS NOT NULL),
d AS (SELECT component_type_vehicle_id, vehicle_id, user_id, min(day + CAST(n AS INT)) AS limit_date
      FROM l WHERE n <= 365 GROUP BY ALL)
SELECT component_type_vehicle_id, vehicle_id, user_id, limit_date,
       list_filter(list_transform(generate_series(1, 60), lambda i: limit_date - CAST(i AS INT)),
                   lambda x: isodow(x) <= 5 AND strftime(x, '%m-%d') NOT IN ('01-01', '12-25', '12-26'))[10] AS book_by
FROM d
"""

PROJECTION_RANKING_SQL = SERIES_READINGS_SQL_CTE + "," + USABLE_CURVES_SQL + """,
curves AS (SELECT *, row_number() OVER () AS c FROM (SELECT DISTINCT id, t, m, d FROM u)),
pairs AS (
  SELECT c, t, r.pos, r.mileage AS x, r.damage AS y, m, d,
         CAST(len(list_filter(m, lambda k: k < r.mileage)) AS INTEGER) AS step
  FROM readings r JOIN curves c ON lower(r.damage_id) = c.id AND r.damage_type_id = c.t
  WHERE r.mileage > m[1] AND r.mileage <= m[-1] AND r.damage IS NOT NULL),
last AS (SELECT t, c, arg_max(d[step] + (d[step + 1] - d[step]) * (x - m[step]) / (m[step + 1] - m[step]), pos) AS a,
             arg_max(y, pos) AS b FROM pairs GROUP BY t, c),
k AS (SELECT p.t, sum(sign(p.a - q.a) * sign(p.b - q.b)) AS s, count(*) FILTER (WHERE p.a <> q.a) AS x,
             count(*) FILTER (WHERE p.b <> q.b) AS y
      FROM last p JOIN last q ON p.t = q.t AND p.c < q.c GROUP BY p.t)
SELECT p.t AS damage_type_id, count(*) AS n, any_value(CASE WHEN x > 0 AND y > 0 THEN s / (sqrt(x) * sqrt(y)) END) AS tau
FROM last p LEFT JOIN k ON k.t = p.t GROUP BY p.t
"""

WEAR_CHART_SQL = SERIES_READINGS_SQL_CTE + "," + INSTALLED_PROJECTIONS_SQL + """,
g AS (
  SELECT r.damage_id, r.damage_type_id, r.mileage AS x, arg_max(r.damage, r.pos) AS a
  FROM readings r JOIN k USING (damage_id, damage_type_id)
  WHERE r.mileage IS NOT NULL AND r.damage IS NOT NULL GROUP BY ALL),
h AS (SELECT damage_id, damage_type_id, unnest(m) AS x, unnest(d) AS b FROM k),
j AS (SELECT damage_id, damage_type_id, x, a, b FROM g FULL JOIN h USING (damage_id, damage_type_id, x))
SELECT damage_id, damage_type_id, x AS mileage, last_value(a IGNORE NULLS) OVER w AS measured,
       last_value(b IGNORE NULLS) OVER w AS projected,
       CASE WHEN b IS NULL THEN 'measured' WHEN a IS NULL THEN 'projected' ELSE 'both' END AS source
FROM j WINDOW w AS (PARTITION BY damage_id, damage_type_id ORDER BY x ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

COMPONENTS_SQL = """
t AS (SELECT _id AS damage_id, component_type_id, vehicle_id
      FROM component_damages JOIN component_type_vehicle USING (component_type_vehicle_id))
"""

FLEET_WEAR_CURVE_SQL = SERIES_READINGS_SQL_CTE + "," + COMPONENTS_SQL + """,
v AS (SELECT damage_id, damage_type_id, CAST(floor(mileage / 1000) AS BIGINT) AS band, arg_max(damage, pos) AS v
      FROM readings WHERE mileage IS NOT NULL AND damage IS NOT NULL GROUP BY ALL),
spans AS (SELECT damage_id, damage_type_id, unnest(range(min(band), max(band) + 1)) AS band
          FROM v GROUP BY damage_id, damage_type_id),
f AS (SELECT s.damage_id, s.damage_type_id, s.band, v.band AS taken, v.v
      FROM spans s ASOF JOIN v ON s.damage_id = v.damage_id AND s.damage_type_id = v.damage_type_id AND s.band >= v.band)
SELECT component_type_id, damage_type_id, band, count(*) AS series, count(*) FILTER (WHERE band > taken) AS filled,
       avg(v) AS mean, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.9) AS p90
FROM f JOIN t USING (damage_id) WHERE band - taken <= 3 GROUP BY ALL
"""

PEER_WEAR_BENCHMARK_SQL = "WITH rates AS (" + DAMAGE_RATE_PER_1000KM_SQL + ")," + COMPONENTS_SQL + """
SELECT damage_id, damage_type_id, component_type_id, vehicle_id, rate, count(*) OVER g AS peers,
       rank() OVER o AS place, dense_rank() OVER o AS level, quantile_cont(rate, 0.5) OVER g AS peer_median
FROM rates JOIN t USING (damage_id) WHERE rate IS NOT NULL
WINDOW g AS (PARTITION BY component_type_id, damage_type_id),
       o AS (PARTITION BY component_type_id, damage_type_id ORDER BY rate DESC)
"""

OVERLAPPING_INSTALLATIONS_SQL = """
WITH i AS (SELECT *, coalesce(removed_at, 'infinity'::TIMESTAMP) AS until FROM component_type_vehicle
           WHERE installed_at IS NOT NULL AND (removed_at IS NULL OR removed_at > installed_at))
SELECT a.vehicle_id, a.component_type_id, a.component_type_vehicle_id AS first_id,
       b.component_type_vehicle_id AS second_id, greatest(a.installed_at, b.installed_at) AS overlap_start,
       least(a.removed_at, b.removed_at) AS overlap_end
FROM i a JOIN i b ON a.vehicle_id = b.vehicle_id AND a.component_type_id = b.component_type_id
  AND a.component_type_vehicle_id < b.component_type_vehicle_id
  AND a.installed_at < b.until AND b.installed_at < a.until
"""
