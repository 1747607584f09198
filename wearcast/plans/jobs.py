"""Follow-up on submitted jobs: missing keys, errors, overdue and endless ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wearcast.functions import json as J
from wearcast.functions import temporal as TM
from wearcast.plans.tasks import JOB_STATUS_SQL_CTE, SETTLE_LEDGER_SQL, settled_ledger, task_status
from wearcast.session import checkpoint_root, scratch_folder
from wearcast.sources import tables
from wearcast.sources.versions import publish_version

SERIES_KEYS = ["damage_id", "damage_type_id", "update_date_at"]


def backfill_series_keys(spark: SparkSession, root: str, ledger_dir: str | None = None) -> DataFrame:
    """Complete old ledger rows with the series keys that their jobs' callbacks carry.

    A row is filled if it has none of the three keys and all callbacks of its
    job agree on them. The completed ledger is published as a new version; a
    second run over it finds nothing to fill.
    """
    events = tables.read_table(spark, root, "task_events").where(F.col("job_id").isNotNull())
    said = events.select("job_id", J.parse(F.col("callback_param")).alias("_p")).select(
        "job_id", J.text(F.col("_p"), "$.damage_id").alias("damage_id"),
        J.whole_number(F.col("_p"), "$.damage_type_id").alias("damage_type_id"),
        J.text(F.col("_p"), "$.update_date_at").alias("update_date_at")).dropna(subset=SERIES_KEYS)
    keys = F.struct(*SERIES_KEYS)
    agreed = said.groupBy("job_id").agg(F.min(keys).alias("_low"), F.max(keys).alias("_high")).where(
        F.col("_low") == F.col("_high"))
    requests = tables.read_table(spark, root, "requests")
    joined = requests.join(agreed.select("job_id", F.col("_low").alias("_keys")), "job_id", "left")
    lacks = F.coalesce(*SERIES_KEYS[:1], F.col("damage_type_id").cast("string"), "update_date_at").isNull()
    completed = joined.withColumn("filled", lacks & F.col("_keys").isNotNull())
    fill = {c: F.when(F.col("filled"), F.col("_keys")[c]).otherwise(F.col(c)) for c in SERIES_KEYS}
    return publish_version(completed.withColumns(fill).select(*requests.columns, "filled"),
                           ledger_dir or scratch_folder(spark, "completed-ledger"))


# A message starts with a code from 400 to 599 at the start of the text or after a space.
MESSAGE_START = r"(?:^|(?<= ))(?=[45][0-9][0-9] )"


def job_errors(failed: DataFrame) -> DataFrame:
    """One row per message of each failed job's ``error`` text, in text order."""
    pieces = F.filter(F.split(F.coalesce("error", F.lit("")), MESSAGE_START), lambda m: F.btrim(m) != "")
    rows = failed.select("job_id", F.posexplode_outer(pieces).alias("_at", "_m"))
    code = F.when(F.regexp_like("_m", F.lit("^[45][0-9][0-9] ")), F.substring("_m", 1, 3).cast("int"))
    return rows.select("job_id", (F.coalesce("_at", F.lit(0)) + 1).alias("pos"), code.alias("code"), "_m").select(
        "job_id", "pos", "code",
        F.when(F.col("code").isNull(), "unknown").when(F.col("code") < 500, "client").otherwise("server").alias("kind"),
        F.btrim(F.when(F.col("code").isNull(), F.col("_m")).otherwise(F.substr("_m", F.lit(4)))).alias("message"))


def route_job_errors(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Why jobs failed, message by message; client and server faults also go to tables of their own."""
    status = task_status(spark, root)
    checkpoint_root(spark)
    # Kept for both writes and the result, so that the jobs' status is worked out once.
    errors = job_errors(status.where((F.col("status") == "Finished") & ~F.col("success"))).checkpoint()
    folder = out or scratch_folder(spark, "job-errors")
    for kind in ("client", "server"):
        errors.where(F.col("kind") == kind).write.mode("errorifexists").parquet(f"{folder}/{kind}")
    return errors


# Days not worked in any year, as month and day.
YEARLY_HOLIDAYS = ((1, 1), (12, 25), (12, 26))


def overdue_jobs(spark: SparkSession, root: str, as_of=None, allowed: int = 2, days=TM.WORKING_DAYS,
                 holidays=YEARLY_HOLIDAYS) -> DataFrame:
    """Jobs without a result after more than ``allowed`` working days.

    ``as_of`` is the date to judge by, by default that of the last callback
    received; ``days`` are the weekdays worked (Monday is 0).
    """
    events = tables.read_table(spark, root, "task_events")
    today = F.lit(as_of).cast("date") if as_of is not None else events.agg(F.to_date(F.max("received_at"))).scalar()
    submitted = tables.read_table(spark, root, "requests").where(F.col("job_id").isNotNull()).groupBy("job_id").agg(
        F.min("created_at").alias("submitted"))
    waiting = task_status(spark, root).where(F.col("status") != "Finished").select("job_id", "status").join(
        submitted, "job_id").withColumn("_from", F.to_date("submitted")).withColumn("_to", today)
    waiting = waiting.where(F.col("_from") < F.col("_to"))
    worked = TM.weekdays_between(F.col("_from"), F.col("_to"), days) - TM.yearly_days_between(
        F.col("_from"), F.col("_to"), holidays, days)
    return waiting.select("job_id", "status", "submitted", worked.alias("working_days")).where(
        F.col("working_days") > allowed)


def escalate_resubmissions(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Series submitted ``n`` times or more for one vehicle state without finishing, and the ``n``-th submission."""
    rows = settled_ledger(spark, root).dropna(subset=SERIES_KEYS)
    order = Window.partitionBy(*SERIES_KEYS).orderBy("created_at", "request_id")
    nth = F.when(F.col("_nth") == n, F.struct("request_id", "created_at"))
    groups = rows.withColumn("_nth", F.row_number().over(order)).groupBy(*SERIES_KEYS).agg(
        F.max(nth).alias("_at"), F.count(F.lit(1)).alias("submissions"), F.max("created_at").alias("last_at"),
        F.count_if(F.col("status") == "Finished").alias("_finished"))
    return groups.where((F.col("submissions") >= n) & (F.col("_finished") == 0)).select(
        *SERIES_KEYS, F.col("_at.request_id").alias("request_id"), F.col("_at.created_at").alias("escalated_at"),
        "submissions", "last_at")


# ------------------------------------------------------------ reference SQL

BACKFILL_SERIES_KEYS_SQL = """
WITH c AS (
  SELECT job_id, CASE WHEN json_valid(callback_param) THEN callback_param END AS p
  FROM task_events WHERE job_id IS NOT NULL),
s AS (
  SELECT job_id, json_extract_string(p, '$.damage_id') AS d,
         CAST(CAST(json_extract(p, '$.damage_type_id') AS DOUBLE) AS BIGINT) AS t,
         json_extract_string(p, '$.update_date_at') AS u
  FROM c
  WHERE json_type(p, '$.damage_id') = 'VARCHAR' AND json_type(p, '$.update_date_at') = 'VARCHAR'
    AND json_type(p, '$.damage_type_id') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
    AND CAST(json_extract(p, '$.damage_type_id') AS DOUBLE) % 1 = 0),
a AS (SELECT job_id, any_value(d) AS d, any_value(t) AS t, any_value(u) AS u
      FROM (SELECT DISTINCT * FROM s) GROUP BY job_id HAVING count(*) = 1),
r AS (
  SELECT requests.*, a.d, a.t, a.u,
         requests.damage_id IS NULL AND damage_type_id IS NULL AND update_date_at IS NULL
           AND a.job_id IS NOT NULL AS filled
  FROM requests LEFT JOIN a ON requests.job_id = a.job_id)
SELECT request_id, job_id, status, success, notify, user_id, created_at, algorithm,
       CASE WHEN filled THEN d ELSE damage_id END AS damage_id,
       CASE WHEN filled THEN t ELSE damage_type_id END AS damage_type_id,
       CASE WHEN filled THEN u ELSE update_date_at END AS update_date_at, filled
FROM r
"""

OVERDUE_JOBS_SQL = JOB_STATUS_SQL_CTE + """,
w AS (
  SELECT s.job_id, any_value(s.status) AS status, min(r.created_at) AS submitted
  FROM status s JOIN requests r ON r.job_id = s.job_id WHERE s.status <> 'Finished' GROUP BY s.job_id),
t AS (SELECT CAST(max(received_at) AS DATE) AS today FROM task_events),
n AS (
  SELECT job_id, status, submitted,
         (SELECT count(*) FROM range(CAST(submitted AS DATE), today, INTERVAL 1 DAY) g(d)
          WHERE isodow(d) <= 5 AND strftime(d, '%m-%d') NOT IN ('01-01', '12-25', '12-26')) AS working_days
  FROM w, t)
SELECT * FROM n WHERE working_days > 2
"""

ESCALATE_RESUBMISSIONS_SQL = "WITH settled AS (" + SETTLE_LEDGER_SQL + """),
k AS (
  SELECT *, row_number() OVER (PARTITION BY damage_id, damage_type_id, update_date_at
                               ORDER BY created_at, request_id) AS nth
  FROM settled WHERE damage_id IS NOT NULL AND damage_type_id IS NOT NULL AND update_date_at IS NOT NULL)
SELECT damage_id, damage_type_id, update_date_at,
       max(request_id) FILTER (WHERE nth = 5) AS request_id, max(created_at) FILTER (WHERE nth = 5) AS escalated_at,
       count(*) AS submissions, max(created_at) AS last_at
FROM k GROUP BY damage_id, damage_type_id, update_date_at
HAVING count(*) >= 5 AND count(*) FILTER (WHERE status = 'Finished') = 0
"""
