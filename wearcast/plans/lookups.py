"""Time and range lookups between callbacks, the ledger, readings and projections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wearcast.functions import json as J
from wearcast.operators.joins import asof_join, interval_join
from wearcast.plans.projections import load_projection_history
from wearcast.plans.series import SERIES_READINGS_SQL_CTE, series_readings
from wearcast.sources import tables


def callback_submission_asof(spark: SparkSession, root: str) -> DataFrame:
    """For each callback, the latest ledger submission of its series at or before it.

    The series key comes from the callback's correlation record; a callback
    answering its own job shows ``same_job`` true. Series are small groups,
    which is what the as-of scan partitions by.
    """
    events = tables.read_table(spark, root, "task_events")
    p = J.parse(F.col("callback_param"))
    left = events.select(
        "job_id", "event_time", "status",
        F.try_variant_get(p, "$.damage_id", "string").alias("damage_id"),
        J.whole_number(p, "$.damage_type_id").alias("damage_type_id"),
    ).where(F.col("damage_id").isNotNull() & F.col("damage_type_id").isNotNull())
    right = tables.read_table(spark, root, "requests").where(
        F.col("damage_id").isNotNull() & F.col("damage_type_id").isNotNull()
    ).select("damage_id", "damage_type_id", "created_at", F.col("request_id").alias("submission_id"),
             F.col("job_id").alias("submission_job_id"),
             F.col("created_at").alias("submitted_at"))
    joined = asof_join(left, right, ["damage_id", "damage_type_id"], "event_time", "created_at",
                       ["submission_id", "submission_job_id", "submitted_at"])
    return joined.withColumn("same_job", F.col("submission_job_id") == F.col("job_id"))


def readings_in_projection_range(spark: SparkSession, root: str) -> DataFrame:
    """Each reading paired with every stored projection of its series covering its mileage.

    A projection covers the distance from its first to its last projected
    mileage (both ends included).
    """
    points = series_readings(spark, root).select("damage_id", "damage_type_id", "pos", "mileage")
    hist = load_projection_history(spark, root).select(
        F.col("_id").alias("outlook_id"), "damage_id", "damage_type_id",
        F.col("first_mileage").alias("range_start"),
        F.try_element_at(F.col("results.mileage"), F.lit(-1)).alias("range_end"),
    ).where(~F.isnan("range_end"))
    pairs = interval_join(points, hist, ["damage_id", "damage_type_id"], "mileage",
                          "range_start", "range_end")
    return pairs.select("damage_id", "damage_type_id", "pos", "mileage", "outlook_id",
                        "range_start", "range_end")


# Job states from first to last; a late callback cannot take a job back.
STATUS_ORDER = ("Submitted", "Pending", "In Progress", "Finished")


def job_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Submissions and callbacks of every job in time order, with the furthest status so far."""
    requests = tables.read_table(spark, root, "requests").where(F.col("job_id").isNotNull())
    submitted = requests.select("job_id", F.col("created_at").alias("t"),
                                F.lit("ledger").alias("source"), F.lit("Submitted").alias("status"))
    events = tables.read_table(spark, root, "task_events").join(
        requests.select("job_id").distinct(), "job_id", "left_semi")
    called = events.select("job_id", F.col("event_time").alias("t"),
                           F.lit("callback").alias("source"), "status")
    reached = F.array_position(F.array(*[F.lit(x) for x in STATUS_ORDER]), F.col("status"))
    w = Window.partitionBy("job_id").orderBy("t", F.col("source").desc(), reached).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    furthest = F.max(F.struct(reached.alias("step"), F.col("status").alias("status"))).over(w)
    return submitted.unionByName(called).withColumn("status_so_far", furthest["status"])


# ------------------------------------------------------------ reference SQL

READINGS_IN_PROJECTION_RANGE_SQL = SERIES_READINGS_SQL_CTE + """,
h AS (
  SELECT _id AS outlook_id, lower(trim(damage_id)) AS damage_id, damage_type_id,
         CASE WHEN isnan(results.mileage[1]) THEN NULL ELSE results.mileage[1] END AS range_start,
         results.mileage[-1] AS range_end
  FROM damage_outlooks)
SELECT r.damage_id, r.damage_type_id, r.pos, r.mileage, h.outlook_id, h.range_start, h.range_end
FROM readings r JOIN h ON r.damage_id = h.damage_id AND r.damage_type_id = h.damage_type_id
WHERE r.mileage IS NOT NULL AND NOT isnan(h.range_end) AND h.range_start <= h.range_end
  AND r.mileage BETWEEN h.range_start AND h.range_end
"""

JOB_TIMELINE_SQL = """
WITH r AS (SELECT * FROM requests WHERE job_id IS NOT NULL),
e AS (
  SELECT job_id, created_at AS t, 'ledger' AS source, 'Submitted' AS status, 1 AS step FROM r
  UNION ALL
  SELECT job_id, event_time, 'callback', status,
         list_position(['Submitted', 'Pending', 'In Progress', 'Finished'], status)
  FROM task_events WHERE job_id IN (SELECT job_id FROM r))
SELECT job_id, t, source, status,
       ['Submitted', 'Pending', 'In Progress', 'Finished'][max(step) OVER (
         PARTITION BY job_id ORDER BY t, source DESC, step
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)] AS status_so_far
FROM e
"""
