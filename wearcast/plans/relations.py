"""How vehicles, components and documents relate: merges, coverage, checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.operators import aggregates as A
from wearcast.operators.joins import key_cardinality, merge_outer
from wearcast.sources import tables

# A lookup table at most this many rows is broadcast to the join.
BROADCAST_LOOKUP_ROWS = 100_000


def vehicle_component_outer_merge(spark: SparkSession, root: str) -> DataFrame:
    """Full outer merge of vehicles and components on vehicle_id, nulls matching."""
    v = tables.vehicles_positional(spark, root)
    c = tables.components_positional(spark, root)
    merged = merge_outer(v, c, ["vehicle_id"], unmatched_nulls=True)
    return merged.select("vehicle_id", "slug", "user_id", "updated_at",
                         "component_type_vehicle_id", "component_type_id")


def component_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Each component and document marked as both, component only or document only."""
    c = tables.components_positional(spark, root).select("component_type_vehicle_id")
    d = tables.damage_documents(spark, root).select(
        "component_type_vehicle_id", F.col("_id").alias("damage_id")
    )
    merged = merge_outer(c, d, ["component_type_vehicle_id"], unmatched_nulls=True)
    return merged.select("component_type_vehicle_id", "damage_id", "side")


def join_cardinality_check(spark: SparkSession, root: str) -> DataFrame:
    """Component keys that do not relate one to one with damage documents."""
    c = tables.components_positional(spark, root).select("component_type_vehicle_id")
    d = tables.damage_documents(spark, root).select("component_type_vehicle_id")
    return key_cardinality(c, d, "component_type_vehicle_id")


def modal_component_type_per_user(spark: SparkSession, root: str) -> DataFrame:
    """Every most common installed component type per owner, ties included."""
    v = tables.vehicles_positional(spark, root).where(F.col("user_id").isNotNull())
    c = tables.components_positional(spark, root)
    joined = v.join(c, "vehicle_id").select("user_id", "component_type_id")
    return A.all_modes(joined, ["user_id"], "component_type_id").select(
        "user_id", "component_type_id", "n"
    )


def recode_component_types(spark: SparkSession, root: str) -> DataFrame:
    """Installed components with the code and category of their type."""
    c = tables.components_positional(spark, root).select(
        "component_type_vehicle_id", "component_type_id"
    )
    kinds = tables.read_table(spark, root, "component_types").select(
        "component_type_id", "code", "category"
    )
    if kinds.count() <= BROADCAST_LOOKUP_ROWS:
        kinds = F.broadcast(kinds)
    joined = c.join(kinds, "component_type_id", "left")
    return joined.select(
        "component_type_vehicle_id", "component_type_id", "code",
        F.coalesce(F.col("category"), F.lit("unknown")).alias("category"),
    )


def task_status_value_counts(spark: SparkSession, root: str) -> DataFrame:
    """How often each callback status occurs, with its share of all callbacks."""
    events = tables.read_table(spark, root, "task_events")
    return A.value_counts(events, ["status"])


# ------------------------------------------------------------ reference SQL

VEHICLE_COMPONENT_OUTER_MERGE_SQL = """
SELECT coalesce(v.vehicle_id, c.vehicle_id) AS vehicle_id, v.slug, v.user_id, v.updated_at,
       c.component_type_vehicle_id, c.component_type_id
FROM vehicles v FULL OUTER JOIN component_type_vehicle c
  ON v.vehicle_id IS NOT DISTINCT FROM c.vehicle_id
"""

COMPONENT_COVERAGE_SQL = """
SELECT coalesce(c.component_type_vehicle_id, d.component_type_vehicle_id) AS component_type_vehicle_id,
       d._id AS damage_id,
       CASE WHEN c.k AND d.k THEN 'both' WHEN c.k THEN 'left_only' ELSE 'right_only' END AS side
FROM (SELECT component_type_vehicle_id, true AS k FROM component_type_vehicle) c
FULL OUTER JOIN (SELECT component_type_vehicle_id, _id, true AS k FROM component_damages) d
  ON c.component_type_vehicle_id IS NOT DISTINCT FROM d.component_type_vehicle_id
"""

JOIN_CARDINALITY_CHECK_SQL = """
WITH l AS (SELECT component_type_vehicle_id, count(*) AS n FROM component_type_vehicle GROUP BY 1),
r AS (SELECT component_type_vehicle_id, count(*) AS n FROM component_damages GROUP BY 1)
SELECT coalesce(l.component_type_vehicle_id, r.component_type_vehicle_id) AS component_type_vehicle_id,
       coalesce(l.n, 0) AS left_count, coalesce(r.n, 0) AS right_count
FROM l FULL OUTER JOIN r ON l.component_type_vehicle_id IS NOT DISTINCT FROM r.component_type_vehicle_id
WHERE coalesce(l.n, 0) > 1 OR coalesce(r.n, 0) > 1
"""

MODAL_COMPONENT_TYPE_PER_USER_SQL = """
WITH c AS (
  SELECT v.user_id, t.component_type_id, count(*) AS n
  FROM vehicles v JOIN component_type_vehicle t ON v.vehicle_id = t.vehicle_id
  WHERE v.user_id IS NOT NULL GROUP BY ALL)
SELECT user_id, component_type_id, n FROM c
WHERE n = (SELECT max(n) FROM c c2 WHERE c2.user_id = c.user_id)
"""

RECODE_COMPONENT_TYPES_SQL = """
SELECT c.component_type_vehicle_id, c.component_type_id, k.code,
       coalesce(k.category, 'unknown') AS category
FROM component_type_vehicle c LEFT JOIN component_types k ON c.component_type_id = k.component_type_id
"""
