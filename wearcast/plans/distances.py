"""Damage at regular distances, and components compared there."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.operators.grid import at_regular_distances, distinct_points
from wearcast.plans.series import SERIES_READINGS_SQL_CTE, series_readings_arrays
from wearcast.sources import tables

SERIES = ["damage_id", "damage_type_id"]


def resampled_series(arrays: DataFrame, step: float) -> DataFrame:
    """One row per series with values at multiples of ``step``: the first multiple's number and aligned arrays.

    Nothing is shuffled; series that reach no multiple are left out.
    """
    def resample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for series in batches:
            found = [at_regular_distances(*distinct_points(np.array(m, dtype=float), np.array(d, dtype=float)), step)
                     for m, d in zip(series["mileage"], series["damage"])]
            made = pd.DataFrame({
                "first": [int(numbers[0]) if len(numbers) else None for numbers, _ in found],
                **{name: [values[name] for _, values in found] for name in ("linear", "nearest", "following")},
            }, index=series.index).astype({"first": "Int64"})
            yield pd.concat([series[SERIES], made], axis=1).dropna(subset=["first"])

    return arrays.select(*SERIES, "mileage", "damage").mapInPandas(resample, (
        "damage_id string, damage_type_id long, first long, "
        "linear array<double>, nearest array<double>, following array<double>"))


def damage_by_distance(spark: SparkSession, root: str, step: float = 1000.0) -> DataFrame:
    """Damage of every series at each ``step`` km: interpolated, nearest and next reading."""
    values = F.arrays_zip("linear", "nearest", "following")
    return resampled_series(series_readings_arrays(spark, root), step).select(
        *SERIES, "first", F.posexplode(values).alias("_n", "_v")).select(
        *SERIES, ((F.col("first") + F.col("_n")) * F.lit(float(step))).alias("km"), "_v.*")


def uneven_wear(spark: SparkSession, root: str, category: str = "tyres", step: float = 1000.0) -> DataFrame:
    """Components of one kind in a vehicle, compared at the distances that both have reached."""
    types = tables.read_table(spark, root, "component_types").where(F.col("category") == category).select("component_type_id")
    components = tables.read_table(spark, root, "component_type_vehicle").where(F.col("vehicle_id").isNotNull()).join(
        types, "component_type_id", "left_semi").select("component_type_vehicle_id", "vehicle_id")
    documents = tables.damage_documents(spark, root).join(components, "component_type_vehicle_id")
    owners = documents.select(F.col("_id").alias("damage_id"), "component_type_vehicle_id", "vehicle_id")
    series = resampled_series(series_readings_arrays(spark, root), step).join(owners, "damage_id").select(
        "vehicle_id", "damage_type_id", "damage_id", F.col("component_type_vehicle_id").alias("part"), "first", "linear")
    one = series.select("vehicle_id", "damage_type_id", *[F.col(c).alias(f"{c}_1") for c in ("damage_id", "part", "first", "linear")])
    two = series.select("vehicle_id", "damage_type_id", *[F.col(c).alias(f"{c}_2") for c in ("damage_id", "part", "first", "linear")])
    start = F.greatest("first_1", "first_2")
    end = F.least(F.col("first_1") + F.size("linear_1"), F.col("first_2") + F.size("linear_2"))
    shared = one.join(two, ["vehicle_id", "damage_type_id"]).where("part_1 < part_2").withColumn(
        "points", end - start).where("points > 0")
    part = lambda n: F.slice(f"linear_{n}", (start - F.col(f"first_{n}") + 1).cast("int"), F.col("points").cast("int"))
    gaps = shared.withColumn("gaps", F.zip_with(part(1), part(2), lambda a, b: a - b))
    return gaps.select(
        "vehicle_id", "damage_type_id", F.col("damage_id_1").alias("first_id"), F.col("damage_id_2").alias("second_id"), "points",
        (F.aggregate("gaps", F.lit(0.0), lambda s, g: s + g) / F.col("points")).alias("mean_gap"),
        F.array_max(F.transform("gaps", lambda g: F.abs(g))).alias("max_gap"))


# ------------------------------------------------------------ reference SQL

GRID_SQL_CTE = SERIES_READINGS_SQL_CTE + """,
points AS (SELECT damage_id, damage_type_id, mileage AS x, arg_max(damage, pos) AS y
           FROM readings WHERE isfinite(mileage) AND isfinite(damage) GROUP BY ALL),
segments AS (SELECT *, lead(x) OVER s AS x1, lead(y) OVER s AS y1
             FROM points WINDOW s AS (PARTITION BY damage_id, damage_type_id ORDER BY x)),
steps AS (
  SELECT *, 1000.0 * unnest(generate_series(CAST(ceil(x / 1000) AS BIGINT),
                                            CAST(CASE WHEN x1 IS NULL THEN floor(x / 1000) ELSE ceil(x1 / 1000) - 1 END AS BIGINT))) AS km
  FROM segments),
grid AS (
  SELECT damage_id, damage_type_id, km, CASE WHEN km = x THEN y ELSE y + (y1 - y) * (km - x) / (x1 - x) END AS linear,
         CASE WHEN km = x OR km - x < x1 - km THEN y ELSE y1 END AS nearest, CASE WHEN km = x THEN y ELSE y1 END AS following
  FROM steps)
"""

DAMAGE_BY_DISTANCE_SQL = GRID_SQL_CTE + "SELECT * FROM grid"

UNEVEN_WEAR_SQL = GRID_SQL_CTE + """,
parts AS (
  SELECT g.*, vehicle_id, component_type_vehicle_id AS part
  FROM grid g JOIN component_damages c ON c._id = g.damage_id JOIN component_type_vehicle USING (component_type_vehicle_id)
  JOIN component_types USING (component_type_id) WHERE category = 'tyres')
SELECT a.vehicle_id, a.damage_type_id, a.damage_id AS first_id, b.damage_id AS second_id, count(*) AS points,
       avg(a.linear - b.linear) AS mean_gap, max(abs(a.linear - b.linear)) AS max_gap
FROM parts a JOIN parts b ON a.vehicle_id = b.vehicle_id AND a.damage_type_id = b.damage_type_id AND a.km = b.km AND a.part < b.part
GROUP BY ALL
"""
