"""Which series need a fresh damage projection, and what is sent for them.

A series is due when it has gained more than ``threshold`` km since the
mileage its last projection started from, and its vehicle changed after the
stamp that projection was requested with::

    last(mileages) - coalesce(first(results.mileage), 0) > threshold
    and vehicles.updated_at > coalesce(stamp, 1900-01-01 00:00:00)

Both comparisons are strict. With ``history="all"`` every stored projection
of a series is tested on its own, so an old one that passes yields its own
row; ``history="latest"`` keeps only the newest projection per series. With
``cold_start`` every valid series is due and the history is not looked at; an
empty history alone doesn't switch the rule off, since it may have failed to load.
Rows that cannot be scored are set aside by the checks in
:mod:`wearcast.plans.series`, not allowed to fail the run.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.functions.arrays import first_element, nan_to_null
from wearcast.functions.stamps import (
    DECODE_STAMP_SQL,
    decode_stamp,
    encode_stamp,
    stamp_or_epoch,
)
from wearcast.plans.series import (
    SERIES_SQL_CTE,
    series_with_checks,
)
from wearcast.sources import tables

DEFAULT_THRESHOLD = 1000


def projection_history(outlooks: DataFrame) -> DataFrame:
    """Stored projections keyed by series, with the stamp decoded.

    Document ids are object ids in hex; they are trimmed and lower-cased so
    an id stored in upper case still names its document. ``first_mileage``
    is the mileage the projection starts from.
    """
    return outlooks.select(
        "_id",
        F.lower(F.btrim(F.col("damage_id"))).alias("damage_id"),
        "damage_type_id",
        "update_date_at",
        decode_stamp(F.col("update_date_at")).alias("stamp"),
        nan_to_null(first_element(F.col("results.mileage"))).alias("first_mileage"),
        "results",
    )


def load_projection_history(spark: SparkSession, root: str) -> DataFrame:
    """The projection history as used by the due rule."""
    return projection_history(tables.read_table(spark, root, "damage_outlooks"))


def apply_due_rule(series: DataFrame, history: DataFrame, threshold=DEFAULT_THRESHOLD,
                   mode: str = "all", cold_start: bool = False) -> DataFrame:
    """Valid series that need a new projection, in no particular order."""
    valid = series.where(F.col("reason").isNull()).drop("reason")
    if cold_start:
        due = valid.select(
            "*",
            F.lit(None).cast("double").alias("first_mileage"),
            F.lit(None).cast("timestamp_ntz").alias("stamp"),
        )
        return due.withColumn("gap", F.col("last_mileage"))
    keys = ["damage_id", "damage_type_id"]
    prior = history.where(F.col("damage_id").isNotNull() & F.col("damage_type_id").isNotNull())
    prior = prior.select(*keys, "first_mileage", "stamp")
    if mode == "latest":
        newest = F.max_by(
            F.struct("first_mileage", "stamp"),
            F.struct(stamp_or_epoch(F.col("stamp")), F.col("first_mileage")),
        )
        prior = prior.groupBy(*keys).agg(newest.alias("p")).select(*keys, "p.*")
    elif mode != "all":
        raise ValueError("mode must be 'all' or 'latest'")
    joined = valid.join(prior, keys, "left")
    gap = F.col("last_mileage") - F.coalesce(F.col("first_mileage"), F.lit(0.0))
    return joined.withColumn("gap", gap).where(
        (F.col("gap") > F.lit(threshold)) & (F.col("updated_at") > stamp_or_epoch(F.col("stamp")))
    )


def due_series(spark: SparkSession, root: str, user=None, threshold=DEFAULT_THRESHOLD,
               history: str = "all", keep_arrays: bool = False, cold_start: bool = False) -> DataFrame:
    past = load_projection_history(spark, root)
    series = series_with_checks(spark, root, user, keep_arrays)
    return apply_due_rule(series, past, threshold, history, cold_start)


DUE_COLUMNS = [
    "vehicle_id",
    "user_id",
    "updated_at",
    "component_type_vehicle_id",
    "component_type_id",
    "damage_id",
    "damage_type_id",
    "last_mileage",
    "first_mileage",
    "stamp",
    "gap",
]


def due_projections(spark: SparkSession, root: str, user=None, threshold=DEFAULT_THRESHOLD,
                    history: str = "all", cold_start: bool = False) -> DataFrame:
    """Series that need a new projection, ordered by vehicle change, newest first."""
    due = due_series(spark, root, user, threshold, history, cold_start=cold_start)
    return due.select(DUE_COLUMNS).orderBy(
        F.desc_nulls_last("updated_at"), F.asc("damage_id"), F.asc("damage_type_id"))


# ------------------------------------------------------------------ payloads


def payload_rows(due: DataFrame) -> DataFrame:
    """Model input and correlation record per distinct due series and stamp."""
    distinct = due.select(
        "damage_id", "damage_type_id", "updated_at", "user_id", "distance", "damage"
    ).dropDuplicates(["damage_id", "damage_type_id", "updated_at"])
    stamp = encode_stamp(F.col("updated_at"))
    return distinct.select(
        "damage_id",
        "damage_type_id",
        "updated_at",
        "user_id",
        stamp.alias("update_date_at"),
        F.to_json(
            F.struct(
                F.struct(
                    F.col("damage").alias("damage"), F.col("distance").alias("distance")
                ).alias("data")
            )
        ).alias("payload"),
        F.to_json(
            F.struct(
                F.col("damage_id").alias("damage_id"),
                F.col("damage_type_id").alias("damage_type_id"),
                stamp.alias("update_date_at"),
            )
        ).alias("correlation"),
        "distance",
        "damage",
    )


def submission_payloads(spark: SparkSession, root: str, user=None,
                        threshold=DEFAULT_THRESHOLD) -> DataFrame:
    """What is sent to the scoring service for each valid due series."""
    due = due_series(spark, root, user, threshold, keep_arrays=True)
    return payload_rows(due).select(
        "damage_id", "damage_type_id", "update_date_at", "payload", "correlation"
    )


def encrypt_payloads(payloads: DataFrame, key: bytes) -> DataFrame:
    """AES-GCM encryption of each payload with a fresh random nonce per row."""
    if len(key) != 32:
        raise ValueError("key must be 32 bytes")
    k = F.lit(bytearray(key))
    cipher = F.aes_encrypt(F.col("payload"), k, F.lit("GCM"))
    encrypted = payloads.select("damage_id", "damage_type_id", "update_date_at", "payload",
                                cipher.alias("cipher"))
    back = F.try_aes_decrypt(F.col("cipher"), k, F.lit("GCM")).cast("string")
    return encrypted.select(
        "damage_id",
        "damage_type_id",
        "update_date_at",
        "cipher",
        F.coalesce(back == F.col("payload"), F.lit(False)).alias("roundtrip_ok"),
    )


def decrypt_payloads(encrypted: DataFrame, key: bytes) -> DataFrame:
    """Payload text back from ``cipher``; null when the key or bytes are wrong."""
    k = F.lit(bytearray(key))
    return encrypted.withColumn(
        "payload", F.try_aes_decrypt(F.col("cipher"), k, F.lit("GCM")).cast("string")
    )


def protect_payloads(spark: SparkSession, root: str, key: bytes | None = None) -> DataFrame:
    """Encrypted payloads; without a key, a fresh random one is drawn per run."""
    secret = key if key is not None else os.urandom(32)
    return encrypt_payloads(submission_payloads(spark, root), secret)



# ------------------------------------------------------------ reference SQL


DUE_PROJECTIONS_SQL = SERIES_SQL_CTE + """,
hist AS (
  SELECT lower(trim(damage_id)) AS damage_id, damage_type_id,
         """ + DECODE_STAMP_SQL.format(col="update_date_at") + """ AS stamp,
         CASE WHEN isnan(results.mileage[1]) THEN NULL ELSE results.mileage[1] END AS first_mileage
  FROM damage_outlooks
  WHERE damage_id IS NOT NULL AND damage_type_id IS NOT NULL)
SELECT s.vehicle_id, s.user_id, s.updated_at, s.component_type_vehicle_id, s.component_type_id,
       s.damage_id, s.damage_type_id, s.mileages[-1] AS last_mileage, h.first_mileage, h.stamp,
       s.mileages[-1] - coalesce(h.first_mileage, 0) AS gap
FROM checked s
LEFT JOIN hist h ON s.damage_id = h.damage_id AND s.damage_type_id = h.damage_type_id
WHERE s.reason IS NULL
  AND s.mileages[-1] - coalesce(h.first_mileage, 0) > 1000
  AND s.updated_at > coalesce(h.stamp, TIMESTAMP '1900-01-01 00:00:00')
"""


def deduplicate_history(spark: SparkSession, root: str, keep: str = "first") -> DataFrame:
    """Stored projections with repeats removed.

    A repeat is a projection with the same series, stamp text and curve as
    another, stored under a different id. ``keep="first"`` keeps the copy
    with the smallest id, ``"last"`` the largest, ``"none"`` drops every
    projection that has a repeat. ``copies`` counts the stored copies.
    """
    outlooks = tables.read_table(spark, root, "damage_outlooks")
    content = ["damage_id", "damage_type_id", "update_date_at", "results"]
    pick = {"first": F.min("_id"), "last": F.max("_id")}
    grouped = outlooks.groupBy(*content).agg(
        F.count(F.lit(1)).alias("copies"),
        (pick.get(keep) if keep in pick else F.min("_id")).alias("_id"),
    )
    if keep == "none":
        grouped = grouped.where(F.col("copies") == 1)
    elif keep not in pick:
        raise ValueError("keep must be 'first', 'last' or 'none'")
    return grouped.select("_id", *content, "copies")

DEDUPLICATE_HISTORY_SQL = """
SELECT min(_id) AS _id, damage_id, damage_type_id, update_date_at, results, count(*) AS copies
FROM damage_outlooks GROUP BY damage_id, damage_type_id, update_date_at, results
"""
