"""Erasure of everything stored about one fleet owner."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wearcast.functions import json as J
from wearcast.session import checkpoint_root, scratch_folder
from wearcast.sources import exports, tables
from wearcast.sources.versions import new_version_name

OWNER_TABLES = ["vehicles", "component_type_vehicle", "component_damages", "damage_outlooks", "requests",
                "task_events", "damage_exports"]

# Document ids are 24 hex digits; the look-ahead also finds those that overlap or stand in longer runs.
ID_ANYWHERE = r"(?=([0-9a-f]{24}))"


def _without(df: DataFrame, value: Column, ids: DataFrame) -> DataFrame:
    """Rows whose ``value`` is not among the one-column ``ids``; rows with a null value stay.

    Null values are common and would meet in one task of a shuffled join, so
    they are spread by a hash of their row, behind a character no id holds.
    """
    hashed = F.xxhash64(*[f.name for f in df.schema if isinstance(f.dataType, T.AtomicType)]).cast("string")
    key = F.coalesce(value.cast("string"), F.concat(F.lit("\u0001"), hashed))
    erased = ids.toDF("_erased").select(F.col("_erased").cast("string"))
    return df.join(erased, key == F.col("_erased"), "left_anti")


def lines_naming(lines: DataFrame, ids: DataFrame) -> DataFrame:
    """Key (line_id and digest) of every export line, broken ones too, that holds one of ``ids`` in its text."""
    found = lines.select("line_id", F.sha2("line", 256).alias("digest"),
                         F.explode(F.array_distinct(F.regexp_extract_all(F.lower("line"), F.lit(ID_ANYWHERE), 1)))
                         .alias("_id"))
    return found.join(ids.toDF("_id"), "_id", "left_semi").select("line_id", "digest").distinct()


def without_owner(stored: dict[str, DataFrame], user: int) -> dict[str, DataFrame]:
    """Every table without the rows that belong to ``user``.

    Vehicles lead to their components, those to damage documents (stored or
    exported), and those to projections, jobs, callbacks and export lines.
    Nulls match nothing and the letter case of document ids is ignored. The
    document ids are checkpointed, since five tables are compared with them.
    """
    owned = F.col("user_id").eqNullSafe(F.lit(user).cast("bigint"))
    vehicles = stored["vehicles"].where(owned).select("vehicle_id").distinct()
    installed = stored["component_type_vehicle"]
    components = installed.join(vehicles, "vehicle_id", "left_semi").select("component_type_vehicle_id").distinct()
    lines = stored["damage_exports"]
    known = [stored["component_damages"], exports.decoded_documents(exports.decode_lines(lines))]
    documents = reduce(DataFrame.unionByName, [d.select("_id", "component_type_vehicle_id") for d in known]).join(
        components, "component_type_vehicle_id", "left_semi").select(F.lower("_id").alias("_id")).distinct().checkpoint()

    requests, document = stored["requests"], F.lower("damage_id")
    of_documents = requests.join(documents, document == documents["_id"], "left_semi")
    jobs = requests.where(owned).select("job_id").union(of_documents.select("job_id")).distinct()
    events = stored["task_events"]
    reported = F.lower(J.text(J.parse(F.col("callback_param")), "$.damage_id"))
    named = lines_naming(lines, documents)
    return {
        "vehicles": stored["vehicles"].where(~owned),
        "component_type_vehicle": _without(installed, F.col("vehicle_id"), vehicles),
        "component_damages": _without(stored["component_damages"], F.lower("_id"), documents),
        "damage_outlooks": _without(stored["damage_outlooks"], document, documents),
        "requests": _without(requests.where(~owned), document, documents),
        "task_events": _without(_without(events, F.col("job_id"), jobs), reported, documents),
        "damage_exports": lines.join(named, lines["line_id"].eqNullSafe(named["line_id"])
                                     & (F.sha2(lines["line"], 256) == named["digest"]), "left_anti"),
    }


def erase_owner(spark: SparkSession, root: str, user: int = 5, versions: str | None = None) -> DataFrame:
    """Remove everything stored about ``user`` and count the rows removed from and kept in each table.

    The cleaned tables are written together as one new version, a folder below
    ``versions`` laid out like ``root``, so no reader sees some tables cleaned
    and others not. The counts are written last, as the table ``erasure``: a
    version without it is incomplete, and the job can simply run again. The
    tables under ``root`` stay as they are; to complete an erasure, switch
    readers to the new version and then delete the older ones.
    """
    checkpoint_root(spark)
    target = f"{(versions or scratch_folder(spark, 'erasures')).rstrip('/')}/{new_version_name()}"
    stored = {name: spark.read.parquet(tables.table_path(root, name)) for name in OWNER_TABLES}
    counts = []
    for name, cleaned in without_owner(stored, user).items():
        path = tables.table_path(target, name)
        cleaned.write.parquet(path)
        before = stored[name].select(F.lit(1).alias("before"), F.lit(0).alias("after"))
        after = spark.read.parquet(path).select(F.lit(0).alias("before"), F.lit(1).alias("after"))
        counts.append(before.unionByName(after).agg(
            F.lit(name).alias("table_name"), F.sum(F.col("before") - F.col("after")).alias("removed"),
            F.sum("after").alias("kept")))
    report = tables.table_path(target, "erasure")
    reduce(DataFrame.unionByName, counts).select(
        "table_name", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("removed", "kept")]).write.parquet(report)
    return spark.read.parquet(report)


# ------------------------------------------------------------ reference SQL

ERASE_OWNER_SQL = """
WITH v AS (SELECT vehicle_id FROM vehicles WHERE user_id = 5),
c AS (SELECT component_type_vehicle_id AS c FROM component_type_vehicle WHERE vehicle_id IN (FROM v)),
parsed AS (SELECT CASE WHEN json_valid(line) THEN line END AS j FROM damage_exports),
exported AS (
  SELECT json_extract_string(j, '$._id."$oid"') AS id,
         CAST(coalesce(json_extract_string(j, '$.component_type_vehicle_id."$numberLong"'),
                       json_extract_string(j, '$.component_type_vehicle_id')) AS BIGINT) AS c
  FROM parsed),
d AS (SELECT DISTINCT lower(id) AS id
      FROM (SELECT _id AS id, component_type_vehicle_id AS c FROM component_damages UNION ALL FROM exported)
      WHERE c IN (FROM c) AND id IS NOT NULL),
r AS (SELECT job_id, coalesce(user_id = 5, false) OR coalesce(lower(damage_id) IN (FROM d), false) AS gone FROM requests),
j AS (SELECT DISTINCT job_id FROM r WHERE gone AND job_id IS NOT NULL),
marked AS (
  SELECT 'vehicles' AS table_name, coalesce(user_id = 5, false) AS gone FROM vehicles
  UNION ALL SELECT 'component_type_vehicle', coalesce(vehicle_id IN (FROM v), false) FROM component_type_vehicle
  UNION ALL SELECT 'component_damages', coalesce(lower(_id) IN (FROM d), false) FROM component_damages
  UNION ALL SELECT 'damage_outlooks', coalesce(lower(damage_id) IN (FROM d), false) FROM damage_outlooks
  UNION ALL SELECT 'requests', gone FROM r
  UNION ALL SELECT 'task_events', coalesce(job_id IN (FROM j), false) OR coalesce(lower(json_extract_string(
      CASE WHEN json_valid(callback_param) THEN callback_param END, '$.damage_id')) IN (FROM d), false) FROM task_events
  UNION ALL SELECT 'damage_exports', EXISTS (SELECT 1 FROM d WHERE contains(lower(line), d.id)) FROM damage_exports)
SELECT table_name, count(*) FILTER (gone) AS removed, count(*) FILTER (NOT gone) AS kept FROM marked GROUP BY table_name
"""
