"""Vehicle table jobs: ordering, reshaping, calendar fields, text and hashes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.functions import temporal as TM
from wearcast.functions import text as TX
from wearcast.operators import ordering as O
from wearcast.operators import reshape as H
from wearcast.sources import tables


def vehicles(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_table(spark, root, "vehicles")


def sorted_vehicles(spark: SparkSession, root: str) -> DataFrame:
    """Vehicles by owner, most recently changed first, missing values last."""
    v = tables.vehicles_positional(spark, root).select("vehicle_id", "user_id", "updated_at")
    order = [F.asc_nulls_last("user_id"), F.desc_nulls_last("updated_at"), F.asc("vehicle_id")]
    placed = O.with_position(v, order, "_p")
    return placed.select((F.col("_p") + 1).alias("position"), "vehicle_id", "user_id", "updated_at")


def vehicle_fields_long(spark: SparkSession, root: str) -> DataFrame:
    """Brand, model and fuel type as field/value rows, nulls kept."""
    v = vehicles(spark, root).select("vehicle_id", "brand", "model_name", "fuel_type")
    return H.melt(v, ["vehicle_id"], ["brand", "model_name", "fuel_type"])


# Fuel types given an indicator column.
FUEL_TYPES = ["cng", "diesel", "electric", "hybrid", "petrol"]


def fuel_type_one_hot(spark: SparkSession, root: str) -> DataFrame:
    """Indicator columns per fuel type, plus one for a missing fuel type."""
    v = vehicles(spark, root)
    return v.select("vehicle_id", *H.one_hot(F.col("fuel_type"), FUEL_TYPES, "fuel"))


def vehicle_update_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Calendar fields of each vehicle's last change time."""
    v = tables.vehicles_positional(spark, root).where(F.col("updated_at").isNotNull())
    ts = F.col("updated_at")
    day = F.to_date(ts)
    return v.select(
        "vehicle_id",
        F.year(ts).alias("year"),
        F.quarter(ts).alias("quarter"),
        F.month(ts).alias("month"),
        F.dayofmonth(ts).alias("day"),
        F.hour(ts).alias("hour"),
        F.weekday(ts).alias("weekday"),
        F.weekofyear(ts).alias("iso_week"),
        F.date_format(ts, "EEEE").alias("day_name"),
        (F.last_day(day) == day).alias("month_end"),
        TM.is_leap_year(F.year(ts)).alias("leap_year"),
    )


def row_fingerprint(df: DataFrame) -> F.Column:
    """64-bit hash of every column in order; a null marker keeps nulls distinct."""
    parts = []
    for c in df.columns:
        parts += [F.col(c).isNull(), F.col(c)]
    return F.xxhash64(*parts)


def vehicle_row_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """A fingerprint of each vehicle row, to spot changed rows between loads."""
    v = vehicles(spark, root)
    return v.select("vehicle_id", row_fingerprint(v).alias("fingerprint"))


def normalize_slugs(spark: SparkSession, root: str) -> DataFrame:
    """Slugs folded so that case, padding and Unicode form do not matter."""
    v = tables.vehicles_positional(spark, root)
    return v.select("vehicle_id", TX.canonical_text(F.col("slug")).alias("slug_norm"))


def slug_search_stats(spark: SparkSession, root: str) -> DataFrame:
    """Length, dash count, first dash position and prefix tests of slugs."""
    v = tables.vehicles_positional(spark, root).where(F.col("slug").isNotNull())
    s = F.col("slug")
    return v.select(
        "vehicle_id",
        F.char_length(s).alias("length"),
        TX.count_char(s, "-").cast("int").alias("dashes"),
        TX.first_index(s, "-").cast("int").alias("first_dash"),
        F.startswith(s, F.lit("van")).alias("starts_van"),
        TX.all_ascii(s).alias("all_ascii"),
    )


# ------------------------------------------------------------ reference SQL

SORTED_VEHICLES_SQL = """
SELECT row_number() OVER (ORDER BY user_id ASC NULLS LAST, updated_at DESC NULLS LAST,
                          vehicle_id ASC) AS position,
       vehicle_id, user_id, updated_at
FROM vehicles
"""

VEHICLE_FIELDS_LONG_SQL = """
SELECT vehicle_id, 'brand' AS field, brand AS value FROM vehicles
UNION ALL SELECT vehicle_id, 'model_name', model_name FROM vehicles
UNION ALL SELECT vehicle_id, 'fuel_type', fuel_type FROM vehicles
"""

FUEL_TYPE_ONE_HOT_SQL = """
SELECT vehicle_id,
       CAST(coalesce(fuel_type = 'cng', false) AS INTEGER) AS fuel_cng,
       CAST(coalesce(fuel_type = 'diesel', false) AS INTEGER) AS fuel_diesel,
       CAST(coalesce(fuel_type = 'electric', false) AS INTEGER) AS fuel_electric,
       CAST(coalesce(fuel_type = 'hybrid', false) AS INTEGER) AS fuel_hybrid,
       CAST(coalesce(fuel_type = 'petrol', false) AS INTEGER) AS fuel_petrol,
       CAST(fuel_type IS NULL AS INTEGER) AS fuel_nan
FROM vehicles
"""

VEHICLE_UPDATE_CALENDAR_SQL = """
SELECT vehicle_id, CAST(year(updated_at) AS INTEGER) AS year,
       CAST(quarter(updated_at) AS INTEGER) AS quarter, CAST(month(updated_at) AS INTEGER) AS month,
       CAST(day(updated_at) AS INTEGER) AS day, CAST(hour(updated_at) AS INTEGER) AS hour,
       CAST(isodow(updated_at) - 1 AS INTEGER) AS weekday,
       CAST(weekofyear(updated_at) AS INTEGER) AS iso_week,
       dayname(updated_at) AS day_name,
       last_day(CAST(updated_at AS DATE)) = CAST(updated_at AS DATE) AS month_end,
       (year(updated_at) % 4 = 0 AND (year(updated_at) % 100 <> 0 OR year(updated_at) % 400 = 0))
         AS leap_year
FROM vehicles WHERE updated_at IS NOT NULL
"""

SLUG_SEARCH_STATS_SQL = """
SELECT vehicle_id, CAST(length(slug) AS INTEGER) AS length,
       CAST(length(slug) - length(replace(slug, '-', '')) AS INTEGER) AS dashes,
       CAST(instr(slug, '-') - 1 AS INTEGER) AS first_dash,
       starts_with(slug, 'van') AS starts_van,
       NOT regexp_matches(slug, '[^\\x00-\\x7F]') AS all_ascii
FROM vehicles WHERE slug IS NOT NULL
"""

LOAD_VEHICLES_POSITIONAL_SQL = """
SELECT vehicle_id, slug, user_id, updated_at FROM vehicles
"""


# Letters a vehicle identification number never uses.
VIN_EXCLUDED_LETTERS = "IOQ"


def clean_vins(spark: SparkSession, root: str) -> DataFrame:
    """Vehicle identification numbers trimmed, upper-cased and checked.

    ``vin_clean`` drops all white space and upper-cases; ``valid`` is true for
    17 characters of digits and letters other than I, O and Q; ``wmi`` is the
    3-character manufacturer prefix of a valid number.
    """
    v = vehicles(spark, root).select("vehicle_id", "vin")
    clean = F.upper(F.regexp_replace(F.col("vin"), r"\s+", ""))
    valid = clean.rlike(r"^[A-HJ-NPR-Z0-9]{17}$")
    return v.select("vehicle_id", "vin", clean.alias("vin_clean"),
                    F.coalesce(valid, F.lit(False)).alias("valid"),
                    F.when(valid, F.substring(clean, 1, 3)).alias("wmi"))

NORMALIZE_SLUGS_SQL = """
SELECT vehicle_id, lower(trim(nfc_normalize(slug))) AS slug_norm FROM vehicles
"""

CLEAN_VINS_SQL = """
WITH c AS (SELECT vehicle_id, vin, upper(regexp_replace(vin, '\\s+', '', 'g')) AS vin_clean
           FROM vehicles)
SELECT vehicle_id, vin, vin_clean,
       coalesce(regexp_full_match(vin_clean, '[A-HJ-NPR-Z0-9]{17}'), false) AS valid,
       CASE WHEN regexp_full_match(vin_clean, '[A-HJ-NPR-Z0-9]{17}') THEN vin_clean[1:3] END AS wmi
FROM c
"""
