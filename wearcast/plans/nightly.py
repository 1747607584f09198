"""What a nightly scoring run does with every tracked series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.functions.arrays import first_element, nan_to_null
from wearcast.functions.stamps import DECODE_STAMP_SQL, decode_stamp, stamp_or_epoch
from wearcast.plans.projections import DEFAULT_THRESHOLD, series_with_checks
from wearcast.plans.series import SERIES_SQL_CTE
from wearcast.plans.tasks import COMBINED_HISTORY_SQL, SETTLE_LEDGER_SQL, combined_history, settled_ledger

SERIES = ["damage_id", "damage_type_id"]


def nightly_decisions(spark: SparkSession, root: str, threshold: float = DEFAULT_THRESHOLD,
                      algorithm: str = "damage-outlook") -> DataFrame:
    """One decision per series: invalid, unchanged, too_near, pending or submit, the first that applies.

    A series is judged against its newest projection, stored or reported by a
    callback; it is pending while the ledger holds an unfinished submission
    for the vehicle's present state.
    """
    series = series_with_checks(spark, root).dropDuplicates(SERIES)
    start = F.coalesce(nan_to_null(first_element(F.col("results.mileage"))), F.lit(0.0))
    newest = combined_history(spark, root).groupBy(
        F.lower("damage_id").alias("_id"), F.col("damage_type_id").alias("_type")).agg(F.max(F.struct(
            stamp_or_epoch(decode_stamp(F.col("update_date_at"))).alias("stamp"), start.alias("start"))).alias("_newest"))
    waiting = settled_ledger(spark, root).where(
        (F.col("algorithm") == algorithm) & (F.col("status") != "Finished")
    ).select(F.col("damage_id").alias("_w_id"), F.col("damage_type_id").alias("_w_type"),
             decode_stamp(F.col("update_date_at")).alias("_w_stamp")).dropna().distinct().withColumn("_waits", F.lit(True))
    judged = series.join(
        newest, (F.lower("damage_id") == F.col("_id")) & (F.col("damage_type_id") == F.col("_type")), "left",
    ).join(waiting, (F.col("damage_id") == F.col("_w_id")) & (F.col("damage_type_id") == F.col("_w_type"))
           & (F.col("updated_at") == F.col("_w_stamp")), "left")
    changed = F.coalesce(F.col("updated_at") > stamp_or_epoch(F.col("_newest.stamp")), F.lit(False))
    gained = F.col("last_mileage") - F.coalesce("_newest.start", F.lit(0.0))
    decision = (
        F.when(F.col("reason").isNotNull(), "invalid").when(~changed, "unchanged")
        .when(gained <= threshold, "too_near").when(F.col("_waits"), "pending").otherwise("submit"))
    return judged.select(*SERIES, "vehicle_id", decision.alias("decision"))


# ------------------------------------------------------------ reference SQL

NIGHTLY_DECISIONS_SQL = SERIES_SQL_CTE + """,
q AS (SELECT DISTINCT damage_id, damage_type_id, vehicle_id, updated_at, reason, mileages[-1] AS last_mileage FROM checked),
history AS (""" + COMBINED_HISTORY_SQL + """),
h AS (
  SELECT lower(damage_id) AS id, damage_type_id AS t,
         coalesce(""" + DECODE_STAMP_SQL.format(col="update_date_at") + """, TIMESTAMP '1900-01-01') AS stamp,
         CASE WHEN results.mileage[1] IS NULL OR isnan(results.mileage[1]) THEN 0 ELSE results.mileage[1] END AS start
  FROM history),
n AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id, t ORDER BY stamp DESC, start DESC) AS k FROM h) WHERE k = 1),
settled AS (""" + SETTLE_LEDGER_SQL + """),
w AS (SELECT DISTINCT damage_id, damage_type_id, """ + DECODE_STAMP_SQL.format(col="update_date_at") + """ AS stamp
      FROM settled WHERE algorithm = 'damage-outlook' AND status <> 'Finished')
SELECT q.damage_id, q.damage_type_id, q.vehicle_id,
       CASE WHEN reason IS NOT NULL THEN 'invalid'
            WHEN updated_at IS NULL OR updated_at <= coalesce(n.stamp, TIMESTAMP '1900-01-01') THEN 'unchanged'
            WHEN last_mileage - coalesce(n.start, 0) <= 1000 THEN 'too_near'
            WHEN w.stamp IS NOT NULL THEN 'pending' ELSE 'submit' END AS decision
FROM q LEFT JOIN n ON n.id = lower(q.damage_id) AND n.t = q.damage_type_id
LEFT JOIN w ON w.damage_id = q.damage_id AND w.damage_type_id = q.damage_type_id AND w.stamp = q.updated_at
"""
