"""Damage series: documents joined to components and vehicles.

A series is one (damage document, damage type) pair. Its readings are the
parallel arrays ``mileages`` and ``damages[<type>].damage``: the axis is
distance, not time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.functions.arrays import (
    damage_of_type,
    has_null_or_nan,
    last_element,
    nan_to_null,
)
from wearcast.session import scratch_folder
from wearcast.sources import tables

SERIES_COLUMNS = [
    "vehicle_id",
    "slug",
    "user_id",
    "updated_at",
    "component_type_vehicle_id",
    "component_type_id",
    "damage_id",
    "damage_type_id",
    "mileages",
    "damages",
]


def listed_types(types: Column) -> Column:
    """One value per non-null listed type, repeats kept.

    Used with ``explode_outer``: a null, empty or all-null list yields a
    single row with a null type, so the document is not lost.
    """
    return F.explode_outer(F.array_compact(types))


def attach_components(vehicles: DataFrame, components: DataFrame, docs: DataFrame) -> DataFrame:
    """Inner joins vehicle -> component -> document on their ids.

    Null ids never match; orphan components and documents drop out, and
    repeated matches multiply. The two relational tables are joined first
    because they are much smaller than the documents.
    """
    vehicle_components = vehicles.join(components, "vehicle_id", "inner")
    return vehicle_components.join(docs, "component_type_vehicle_id", "inner")


def build_series(vehicles: DataFrame, components: DataFrame, flat_docs: DataFrame) -> DataFrame:
    """Series rows from positional vehicles, components and flattened documents."""
    joined = attach_components(vehicles, components, flat_docs)
    return joined.select(
        "vehicle_id",
        "slug",
        "user_id",
        "updated_at",
        "component_type_vehicle_id",
        "component_type_id",
        F.col("_id").alias("damage_id"),
        listed_types(F.col("damages_types")).alias("damage_type_id"),
        "mileages",
        "damages",
    )


def prepare_series(spark: SparkSession, root: str, user=None) -> DataFrame:
    """One row per damage document and listed type, with component and vehicle.

    ``user`` restricts the run to one tenant; the filter reaches the vehicle
    scan.
    """
    return build_series(
        tables.vehicles_positional(spark, root, user),
        tables.components_positional(spark, root),
        tables.load_component_damages(spark, root),
    )


def series_endpoints(spark: SparkSession, root: str, user=None) -> DataFrame:
    """Series rows reduced to their last readings before any shuffle.

    Same rows as :func:`prepare_series`, but the arrays are cut down to
    ``last_mileage`` and ``last_damage`` on the document side, so the joins
    move scalars instead of whole histories.
    """
    docs = tables.damage_documents(spark, root)
    typed = docs.select(
        "_id",
        "component_type_vehicle_id",
        listed_types(F.col("damages_types")).alias("damage_type_id"),
        nan_to_null(last_element(F.col("mileages"))).alias("last_mileage"),
        "damages",
    )
    reduced = typed.select(
        "_id",
        "component_type_vehicle_id",
        "damage_type_id",
        "last_mileage",
        last_element(damage_of_type(F.col("damages"), F.col("damage_type_id"))["damage"]).alias(
            "last_damage"
        ),
    )
    joined = attach_components(
        tables.vehicles_positional(spark, root, user),
        tables.components_positional(spark, root),
        reduced,
    )
    return joined.select(
        "vehicle_id",
        "user_id",
        "updated_at",
        "component_type_vehicle_id",
        "component_type_id",
        F.col("_id").alias("damage_id"),
        "damage_type_id",
        "last_mileage",
        "last_damage",
    )


# ---------------------------------------------------------------- validation

REJECT_REASONS = ["null_type", "type_missing", "no_readings", "length_mismatch", "null_value"]


def rejection_reason(series: DataFrame) -> Column:
    """The first failed check of a series row, or null when it can be scored."""
    type_key = F.col("damage_type_id").cast("string")
    damage = F.try_element_at(F.col("damages"), type_key)
    mileages = F.col("mileages")
    return (
        F.when(F.col("damage_type_id").isNull(), F.lit("null_type"))
        .when(~F.coalesce(F.map_contains_key("damages", type_key), F.lit(False)), "type_missing")
        .when(F.coalesce(F.size(mileages), F.lit(0)) == 0, "no_readings")
        .when(F.coalesce(F.size(damage), F.lit(-1)) != F.size(mileages), "length_mismatch")
        .when(has_null_or_nan(mileages) | has_null_or_nan(damage), "null_value")
    )


def with_rejection_reason(series: DataFrame) -> DataFrame:
    return series.withColumn("reason", rejection_reason(series))


def valid_series(series: DataFrame) -> DataFrame:
    """Rows of prepared series that pass every check."""
    return with_rejection_reason(series).where(F.col("reason").isNull()).drop("reason")


def rejected_series(series: DataFrame) -> DataFrame:
    """Rows of prepared series that fail a check, each with its first reason."""
    return (
        with_rejection_reason(series)
        .where(F.col("reason").isNotNull())
        .select("damage_id", "damage_type_id", "component_type_vehicle_id", "vehicle_id", "reason")
    )


def typed_documents(docs: DataFrame, keep_arrays: bool = False) -> DataFrame:
    """Damage documents exploded to series, checked and cut to what is needed.

    Every series carries its rejection reason (null when valid) and its last
    mileage. With ``keep_arrays`` the readings of that series alone are kept
    (distance and damage), for payloads and scoring; other types' arrays are
    dropped before any shuffle.
    """
    flat = tables.flatten_damage_documents(docs)
    exploded = flat.select(
        "_id",
        "component_type_vehicle_id",
        listed_types(F.col("damages_types")).alias("damage_type_id"),
        "mileages",
        "damages",
    )
    cols = [
        "_id",
        "component_type_vehicle_id",
        "damage_type_id",
        rejection_reason(exploded).alias("reason"),
        last_element(F.col("mileages")).alias("last_mileage"),
    ]
    if keep_arrays:
        cols += [
            F.col("mileages").alias("distance"),
            damage_of_type(F.col("damages"), F.col("damage_type_id")).alias("damage"),
        ]
    return exploded.select(cols)


def series_with_checks(spark: SparkSession, root: str, user=None, keep_arrays=False,
                       documents: DataFrame | None = None) -> DataFrame:
    """Checked series of ``documents`` (the stored collection by default)."""
    raw = documents if documents is not None else tables.damage_documents(spark, root)
    docs = typed_documents(raw, keep_arrays)
    joined = attach_components(
        tables.vehicles_positional(spark, root, user),
        tables.components_positional(spark, root),
        docs,
    )
    return joined.withColumnRenamed("_id", "damage_id")


def reject_bad_series(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Write unscorable series rows to a quarantine table and return it.

    The run goes on with the valid rows (:func:`valid_series`); only the bad
    rows are set aside, each with one reason.
    """
    target = quarantine or scratch_folder(spark, "quarantine-series")
    checked = series_with_checks(spark, root).where(F.col("reason").isNotNull())
    checked.select("damage_id", "damage_type_id", "component_type_vehicle_id", "vehicle_id", "reason").write.mode(
        "errorifexists").parquet(target)
    return spark.read.parquet(target)


# ------------------------------------------------------------------ readings


def series_arrays(docs: DataFrame) -> DataFrame:
    """One row per series with its readings as aligned arrays.

    A series is a document with a distinct listed type that has a map entry.
    Every array is padded to ``n``, the longest of the four, so element i of
    each belongs to reading i; NaN becomes null. The arrays stay in the
    document's row, so per-series work on them needs no shuffle.
    """
    typed = docs.select(
        F.col("_id").alias("damage_id"),
        F.explode(F.array_distinct(F.array_compact("damages_types"))).alias("damage_type_id"),
        "mileages",
        "damages",
    )
    entry = damage_of_type(F.col("damages"), F.col("damage_type_id"))
    arrays = typed.where(
        F.map_contains_key("damages", F.col("damage_type_id").cast("string"))
    ).select(
        "damage_id",
        "damage_type_id",
        F.col("mileages").alias("m"),
        entry["damage"].alias("d"),
        entry["lower_damage"].alias("lo"),
        entry["upper_damage"].alias("hi"),
    )
    # arrays_zip pads the shorter arrays with nulls up to the longest one.
    empty = F.array().cast("array<double>")
    zipped = arrays.select(
        "damage_id", "damage_type_id",
        F.arrays_zip(*[F.coalesce(F.col(c), empty).alias(name) for c, name in
                       (("m", "mileage"), ("d", "damage"), ("lo", "lower"), ("hi", "upper"))])
        .alias("_z"),
    ).withColumn("n", F.size("_z")).where(F.col("n") > 0)

    def field(name):
        return F.transform("_z", lambda e: nan_to_null(e[name]))

    return zipped.select(
        "damage_id", "damage_type_id", F.col("n").cast("int").alias("n"),
        field("mileage").alias("mileage"), field("damage").alias("damage"),
        field("lower").alias("lower"), field("upper").alias("upper"),
    )


def explode_arrays(arrays: DataFrame, columns: list[str]) -> DataFrame:
    """Long form of aligned series arrays: one row per position, from 1."""
    zipped = F.arrays_zip(*[F.col(c) for c in columns])
    return arrays.select(
        "damage_id", "damage_type_id", F.posexplode(zipped).alias("_p", "_z")
    ).select(
        "damage_id", "damage_type_id", (F.col("_p") + 1).cast("int").alias("pos"),
        *[F.col("_z")[c].alias(c) for c in columns],
    )


def readings_of(docs: DataFrame) -> DataFrame:
    """Long form of raw damage documents: one row per series and reading."""
    return explode_arrays(series_arrays(docs), ["mileage", "damage", "lower", "upper"])


def series_readings(spark: SparkSession, root: str) -> DataFrame:
    """One row per series and reading with distance, damage and bounds."""
    return readings_of(tables.damage_documents(spark, root))


def series_readings_arrays(spark: SparkSession, root: str) -> DataFrame:
    """The readings of every series as aligned arrays, one row per series."""
    return series_arrays(tables.damage_documents(spark, root))


# ------------------------------------------------------------ reference SQL
# DuckDB statements over the tables (registered as views under their names)
# that state what the jobs above return; the tests compare the two.

SERIES_SQL_CTE = """
WITH d AS (
  SELECT _id, component_type_vehicle_id, damages_types,
         list_transform(mileages, lambda x: CASE WHEN isnan(x) THEN NULL ELSE x END) AS mileages,
         damages AS raw_damages
  FROM component_damages),
series AS (
  SELECT v.vehicle_id, v.slug, v.user_id, v.updated_at, c.component_type_vehicle_id,
         c.component_type_id, d._id AS damage_id,
         unnest(CASE WHEN len(list_filter(d.damages_types, lambda x: x IS NOT NULL)) > 0
                     THEN list_filter(d.damages_types, lambda x: x IS NOT NULL)
                     ELSE [NULL::BIGINT] END) AS damage_type_id,
         d.mileages, d.raw_damages
  FROM vehicles v
  JOIN component_type_vehicle c ON v.vehicle_id = c.vehicle_id
  JOIN d ON c.component_type_vehicle_id = d.component_type_vehicle_id),
endpoints AS (
  SELECT vehicle_id, user_id, updated_at, component_type_vehicle_id, component_type_id,
         damage_id, damage_type_id, mileages[-1] AS last_mileage,
         raw_damages[CAST(damage_type_id AS VARCHAR)].damage[-1] AS last_damage
  FROM series),
checked AS (
  SELECT *,
    CASE WHEN damage_type_id IS NULL THEN 'null_type'
         WHEN raw_damages IS NULL OR NOT map_contains(raw_damages, CAST(damage_type_id AS VARCHAR))
           THEN 'type_missing'
         WHEN mileages IS NULL OR len(mileages) = 0 THEN 'no_readings'
         WHEN coalesce(len(raw_damages[CAST(damage_type_id AS VARCHAR)].damage), -1) <> len(mileages)
           THEN 'length_mismatch'
         WHEN len(list_filter(mileages, lambda x: x IS NULL OR isnan(x))) > 0
           OR len(list_filter(raw_damages[CAST(damage_type_id AS VARCHAR)].damage,
                              lambda x: x IS NULL OR isnan(x))) > 0
           THEN 'null_value'
    END AS reason
  FROM series)
"""

PREPARE_SERIES_SQL = SERIES_SQL_CTE + """
SELECT vehicle_id, slug, user_id, updated_at, component_type_vehicle_id, component_type_id,
       damage_id, damage_type_id, mileages,
       map_from_entries(list_transform(map_entries(raw_damages),
                                       lambda e: {'key': e.key, 'value': e.value.damage})) AS damages
FROM series
"""

REJECT_BAD_SERIES_SQL = SERIES_SQL_CTE + """
SELECT damage_id, damage_type_id, component_type_vehicle_id, vehicle_id, reason
FROM checked WHERE reason IS NOT NULL
"""

SERIES_READINGS_SQL_CTE = """
WITH s AS (
  SELECT _id AS damage_id, t AS damage_type_id, mileages AS m,
         damages[CAST(t AS VARCHAR)] AS e
  FROM (SELECT _id, mileages, damages,
               unnest(list_distinct(list_filter(damages_types, lambda x: x IS NOT NULL))) AS t
        FROM component_damages)
  WHERE map_contains(damages, CAST(t AS VARCHAR))),
p AS (
  SELECT *, greatest(coalesce(len(m), 0), coalesce(len(e.damage), 0),
                     coalesce(len(e.lower_damage), 0), coalesce(len(e.upper_damage), 0)) AS n
  FROM s),
readings AS (
  SELECT damage_id, damage_type_id, CAST(pos AS INTEGER) AS pos,
         CASE WHEN isnan(m[pos]) THEN NULL ELSE m[pos] END AS mileage,
         CASE WHEN isnan(e.damage[pos]) THEN NULL ELSE e.damage[pos] END AS damage,
         CASE WHEN isnan(e.lower_damage[pos]) THEN NULL ELSE e.lower_damage[pos] END AS lower,
         CASE WHEN isnan(e.upper_damage[pos]) THEN NULL ELSE e.upper_damage[pos] END AS upper
  FROM (SELECT *, unnest(generate_series(1, n)) AS pos FROM p WHERE n > 0))
"""

SERIES_READINGS_SQL = SERIES_READINGS_SQL_CTE + """
SELECT damage_id, damage_type_id, pos, mileage, damage, lower, upper FROM readings
"""

SERIES_PARTITIONED_PARQUET_SQL = SERIES_SQL_CTE + """
SELECT damage_id, damage_type_id, vehicle_id, mileages FROM series
"""
