"""Job callbacks: current job status, the settled ledger, new projections.

The scoring service reports on each job with callbacks (``task_events``):
Pending, In Progress and finally Finished with a success flag. Callbacks may
be delivered twice or late; every result here is a function of the set of
distinct callbacks, so redelivery and reruns do not change it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wearcast.functions import json as J
from wearcast.functions import temporal as TM
from wearcast.functions.stamps import DECODE_STAMP_SQL, decode_stamp
from wearcast.session import scratch_folder
from wearcast.sources import tables
from wearcast.sources.versions import append_new, publish_version

# Job states in the order a job moves through them.
STATUS_ORDER = ["Pending", "In Progress", "Finished"]


def status_rank(status: Column) -> Column:
    expr = F.lit(None).cast("int")
    for i, name in enumerate(STATUS_ORDER):
        expr = F.when(status == name, F.lit(i)).otherwise(expr)
    return expr


def rank_status(rank: Column) -> Column:
    expr = F.lit(None).cast("string")
    for i, name in enumerate(STATUS_ORDER):
        expr = F.when(rank == i, F.lit(name)).otherwise(expr)
    return expr


def decisive_key() -> Column:
    """Order of callbacks within a job: highest status, then latest event.

    Among callbacks with equal status and time, a successful one wins, then
    one with error text, then one with predictions, then the last received, so
    a redelivered copy that lost its payload cannot hide the original. The
    texts themselves only settle what is left, to keep reruns equal.
    """
    return F.struct(
        "rank",
        "event_time",
        F.coalesce(F.col("success"), F.lit(False)).alias("s"),
        F.col("error").isNotNull().alias("e"),
        F.col("predictions").isNotNull().alias("p"),
        "received_at",
        F.col("error"),
        F.col("predictions"),
    )


def job_partials(events: DataFrame) -> DataFrame:
    """Per job: highest status rank, its deciding event and key, last event time.

    The result merges associatively (see :func:`merge_partials`), so it can
    be built per partition, per micro-batch or per day and combined later;
    copies of a callback never change it.
    """
    ranked = events.where(F.col("job_id").isNotNull()).withColumn(
        "rank", status_rank(F.col("status"))
    ).where(F.col("rank").isNotNull())
    key = decisive_key()
    picked = F.max_by(F.struct(F.col("success"), F.col("error"), F.col("predictions")), key)
    return ranked.groupBy("job_id").agg(
        F.max("rank").alias("rank"),
        picked.alias("event"),
        F.max(key).alias("key"),
        F.max("event_time").alias("last_event_time"),
    )


def merge_partials(partials: DataFrame) -> DataFrame:
    """Combine partial job states from several sources into one per job."""
    return partials.groupBy("job_id").agg(
        F.max("rank").alias("rank"),
        F.max_by("event", "key").alias("event"),
        F.max("key").alias("key"),
        F.max("last_event_time").alias("last_event_time"),
    )


def job_state(events: DataFrame) -> DataFrame:
    """One row per job of the callbacks: its highest status and deciding event.

    The deciding event is the latest by event_time among those with the
    highest status. Aggregation is partial per partition before the shuffle,
    so a job with many callbacks costs one row on the wire per partition.
    """
    return job_partials(events)


def present_state(state: DataFrame) -> DataFrame:
    """Status columns of merged job states."""
    status = F.coalesce(rank_status(F.col("rank")), F.lit("Pending"))
    success = F.coalesce(F.col("event.success"), F.lit(False))
    return state.select(
        "job_id",
        status.alias("status"),
        success.alias("success"),
        F.col("event.error").alias("error"),
        F.when((status == "Finished") & success, F.col("event.predictions")).alias("predictions"),
        "last_event_time",
    )


def status_of_jobs(requests: DataFrame, events: DataFrame) -> DataFrame:
    """Current state of every distinct non-null job id of the ledger."""
    jobs = requests.where(F.col("job_id").isNotNull()).select("job_id").distinct()
    return present_state(jobs.join(job_state(events), "job_id", "left"))


def task_status(spark: SparkSession, root: str) -> DataFrame:
    """Current status of every submitted job from its callbacks."""
    return status_of_jobs(
        tables.read_table(spark, root, "requests"), tables.read_table(spark, root, "task_events")
    )


LEDGER_COLUMNS = [
    "request_id", "job_id", "status", "success", "notify", "user_id", "created_at",
    "algorithm", "damage_id", "damage_type_id", "update_date_at",
]


def settle(requests: DataFrame, status: DataFrame) -> DataFrame:
    """Ledger rows with status, success and last callback time brought up to date."""
    current = status.select(
        "job_id",
        F.col("status").alias("s_status"),
        F.col("success").alias("s_success"),
        "last_event_time",
    )
    joined = requests.join(current, "job_id", "left")
    cols = []
    for c in LEDGER_COLUMNS:
        if c == "status":
            cols.append(F.coalesce(F.col("s_status"), F.lit("Pending")).alias("status"))
        elif c == "success":
            cols.append(F.coalesce(F.col("s_success"), F.lit(False)).alias("success"))
        else:
            cols.append(F.col(c))
    return joined.select(*cols, "last_event_time")


def settled_ledger(spark: SparkSession, root: str) -> DataFrame:
    requests = tables.read_table(spark, root, "requests")
    return settle(requests, status_of_jobs(requests, tables.read_table(spark, root, "task_events")))


def settle_ledger(spark: SparkSession, root: str, ledger_dir: str | None = None) -> DataFrame:
    """Write the settled ledger as a new table version and return that version.

    The settled table is a pure function of the ledger and the distinct
    callbacks, so a rerun writes an identical version.
    """
    target = ledger_dir or scratch_folder(spark, "settled-ledger")
    return publish_version(settled_ledger(spark, root), target)


# --------------------------------------------------------- new projections

CALLBACK_CURVE = "struct<mileage:array<double>,damage:array<double>>"


def finished_projections(events: DataFrame) -> DataFrame:
    """One new history row per job whose successful result can be used."""
    # Each JSON text is parsed once into its own column.
    parsed = events.where(
        (F.col("status") == "Finished")
        & (F.col("success") == F.lit(True))
        & (F.col("is_encrypted") == F.lit(False))
    ).withColumn("_vp", J.parse(F.col("predictions"))).withColumn(
        "_vc", J.parse(F.col("callback_param")))
    v_pred, v_param = F.col("_vp"), F.col("_vc")
    usable = parsed.select(
        "job_id",
        "event_time",
        J.number_array(v_pred, "$.mileage").alias("results_mileage"),
        J.number_array(v_pred, "$.damage").alias("results_damage"),
        J.text(v_param, "$.damage_id").alias("damage_id"),
        J.whole_number(v_param, "$.damage_type_id").alias("damage_type_id"),
        J.text(v_param, "$.update_date_at").alias("update_date_at"),
    ).where(
        F.col("job_id").isNotNull()
        & F.col("results_mileage").isNotNull()
        & F.col("results_damage").isNotNull()
        & F.col("damage_id").isNotNull()
        & F.col("damage_type_id").isNotNull()
        & F.col("update_date_at").isNotNull()
    )
    latest = F.max_by(
        F.struct("damage_id", "damage_type_id", "update_date_at", "results_mileage",
                 "results_damage", "event_time"),
        F.col("event_time"),
    )
    return usable.groupBy("job_id").agg(latest.alias("r")).select("job_id", "r.*")


def extend_history(spark: SparkSession, root: str, history_dir: str | None = None) -> DataFrame:
    """Append finished projections to the history; a rerun appends nothing new.

    Returns the rows that the appended history holds from callbacks.
    """
    target = history_dir or scratch_folder(spark, "callback-history")
    fresh = finished_projections(tables.read_table(spark, root, "task_events"))
    return append_new(fresh, target, key=["job_id"])


def combined_history(spark: SparkSession, root: str) -> DataFrame:
    """Stored projections and projections from callbacks, stacked by name."""
    stored = tables.read_table(spark, root, "damage_outlooks").select(
        "_id", "damage_id", "damage_type_id", "update_date_at", "results"
    )
    reported = finished_projections(tables.read_table(spark, root, "task_events")).select(
        "job_id",
        "damage_id",
        "damage_type_id",
        "update_date_at",
        F.struct(
            F.col("results_mileage").alias("mileage"), F.col("results_damage").alias("damage")
        ).alias("results"),
    )
    stacked = stored.unionByName(reported, allowMissingColumns=True)
    return stacked.select("_id", "job_id", "damage_id", "damage_type_id", "update_date_at",
                          "results")


# ---------------------------------------------------------------- checking


def prediction_check(events: DataFrame) -> DataFrame:
    """Each successful plain-text result checked against the output template.

    The template is a JSON object with number arrays ``mileage`` and
    ``damage`` of equal, non-zero length.
    """
    rows = events.where(
        (F.col("status") == "Finished")
        & (F.col("success") == F.lit(True))
        & (F.col("is_encrypted") == F.lit(False))
    ).withColumn("_v", J.parse(F.col("predictions")))
    v = F.col("_v")
    rows = rows.withColumn("_m", J.number_array(v, "$.mileage")).withColumn(
        "_d", J.number_array(v, "$.damage"))
    m, d = F.col("_m"), F.col("_d")
    reason = (
        F.when(v.isNull(), F.lit("not_json"))
        .when(~J.is_object(v) | m.isNull() | d.isNull(), "missing_field")
        .when((F.size(m) == 0) | (F.size(m) != F.size(d)), "length_mismatch")
    )
    return rows.select(
        "job_id", "event_time", "received_at", reason.isNull().alias("ok"), reason.alias("reason")
    )


def validate_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Flag returned predictions that break the model's output template."""
    return prediction_check(tables.read_table(spark, root, "task_events"))


def callback_fields(events: DataFrame) -> DataFrame:
    """Typed correlation fields and evaluation metrics of every callback."""
    parsed = events.withColumn("_p", J.parse(F.col("callback_param"))).withColumn(
        "_e", J.parse(F.col("evaluations")))
    p, e = F.col("_p"), F.col("_e")
    return parsed.select(
        "job_id",
        "received_at",
        F.try_variant_get(p, "$.damage_id", "string").alias("damage_id"),
        J.whole_number(p, "$.damage_type_id").alias("damage_type_id"),
        decode_stamp(F.try_variant_get(p, "$.update_date_at", "string")).alias("stamp"),
        J.number(e, "$.mae").alias("mae"),
        J.number(e, "$.rmse").alias("rmse"),
    )


def parse_callback_fields(spark: SparkSession, root: str) -> DataFrame:
    """Coerce callback correlation records and metrics to typed values."""
    return callback_fields(tables.read_table(spark, root, "task_events"))


# ------------------------------------------------------------------ timing


def distinct_callbacks(events: DataFrame) -> DataFrame:
    """Callbacks with redelivered copies counted once."""
    return events.dropDuplicates(["job_id", "status", "event_time"])


def job_status_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Status of each job on every hour between its first and last callback.

    Grid points and callbacks are interleaved in one window per job (a job
    has few callbacks and spans a bounded time); a callback at the grid time
    counts, and at equal times the higher status wins.
    """
    events = distinct_callbacks(tables.read_table(spark, root, "task_events")).where(
        F.col("job_id").isNotNull() & status_rank(F.col("status")).isNotNull()
    )
    hour = TM.MICROS["hour"]
    spans = events.groupBy("job_id").agg(
        TM.floor_to(F.min("event_time"), hour).alias("a"),
        TM.floor_to(F.max("event_time"), hour).alias("b"),
    )
    grid = spans.select(
        "job_id",
        F.explode(F.sequence("a", "b", F.expr("INTERVAL 1 HOUR"))).alias("t"),
        F.lit(1).alias("kind"),
        F.lit(None).cast("int").alias("rank"),
        F.lit(None).cast("string").alias("status"),
    )
    marks = events.select(
        "job_id", F.col("event_time").alias("t"), F.lit(0).alias("kind"),
        status_rank(F.col("status")).alias("rank"), "status",
    )
    w = Window.partitionBy("job_id").orderBy("t", "kind", "rank").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    both = grid.unionByName(marks).withColumn("s", F.last("status", ignorenulls=True).over(w))
    return both.where(F.col("kind") == 1).select("job_id", F.col("t").alias("hour"),
                                                 F.col("s").alias("status"))


def round_event_times(spark: SparkSession, root: str) -> DataFrame:
    """Callback times floored and ceiled to the minute, rounded to 15 minutes."""
    events = tables.read_table(spark, root, "task_events")
    t = F.col("event_time")
    minute = TM.MICROS["minute"]
    return events.select(
        "job_id", "event_time",
        TM.floor_to(t, minute).alias("minute_floor"),
        TM.ceil_to(t, minute).alias("minute_ceil"),
        TM.round_half_even_to(t, 15 * minute).alias("quarter_round"),
        F.date_trunc("day", t).cast("timestamp_ntz").alias("day"),
    )


def finished_jobs(spark: SparkSession, root: str) -> DataFrame:
    """Finished jobs with their first submission time and completion time."""
    requests = tables.read_table(spark, root, "requests")
    status = status_of_jobs(requests, tables.read_table(spark, root, "task_events"))
    done = status.where(F.col("status") == "Finished").select(
        "job_id", F.col("last_event_time").alias("finished")
    )
    submitted = requests.where(F.col("job_id").isNotNull()).groupBy("job_id").agg(
        F.min("created_at").alias("submitted")
    )
    return done.join(submitted, "job_id").select("job_id", "submitted", "finished")


def turnaround_business_days(spark: SparkSession, root: str) -> DataFrame:
    """Working days (Monday to Friday) from submission to completion per job."""
    jobs = finished_jobs(spark, root)
    days = TM.weekdays_between(F.to_date("submitted"), F.to_date("finished"))
    return jobs.select("job_id", "submitted", "finished", days.alias("business_days"))


def job_turnaround(spark: SparkSession, root: str) -> DataFrame:
    """Elapsed time from submission to completion, in seconds and as parts."""
    jobs = finished_jobs(spark, root)
    parts = TM.duration_parts(F.col("submitted"), F.col("finished"))
    return jobs.select("job_id", *[c.alias(n) for n, c in parts.items()])


# ------------------------------------------------------------ reference SQL

JOB_STATUS_SQL_CTE = """
WITH jobs AS (SELECT DISTINCT job_id FROM requests WHERE job_id IS NOT NULL),
ev AS (
  SELECT *, CASE status WHEN 'Pending' THEN 0 WHEN 'In Progress' THEN 1
                        WHEN 'Finished' THEN 2 END AS rnk
  FROM task_events WHERE job_id IS NOT NULL),
pick AS (
  SELECT job_id, rnk, success, error, predictions,
         max(event_time) OVER (PARTITION BY job_id) AS last_event_time,
         row_number() OVER (PARTITION BY job_id ORDER BY rnk DESC, event_time DESC,
                            coalesce(success, false) DESC, error IS NOT NULL DESC,
                            predictions IS NOT NULL DESC, received_at DESC, error DESC NULLS LAST,
                            predictions DESC NULLS LAST) AS rn
  FROM ev WHERE rnk IS NOT NULL),
status AS (
  SELECT j.job_id,
         coalesce(CASE p.rnk WHEN 0 THEN 'Pending' WHEN 1 THEN 'In Progress'
                             WHEN 2 THEN 'Finished' END, 'Pending') AS status,
         coalesce(p.success, false) AS success,
         p.error,
         CASE WHEN p.rnk = 2 AND p.success THEN p.predictions END AS predictions,
         p.last_event_time
  FROM jobs j LEFT JOIN (SELECT * FROM pick WHERE rn = 1) p ON j.job_id = p.job_id)
"""

TASK_STATUS_SQL = JOB_STATUS_SQL_CTE + "SELECT * FROM status"

SETTLE_LEDGER_SQL = JOB_STATUS_SQL_CTE + """
SELECT r.request_id, r.job_id, coalesce(s.status, 'Pending') AS status,
       coalesce(s.success, false) AS success, r.notify, r.user_id, r.created_at, r.algorithm,
       r.damage_id, r.damage_type_id, r.update_date_at, s.last_event_time
FROM requests r LEFT JOIN status s ON r.job_id = s.job_id
"""

STATUS_BY_ALGORITHM_CROSSTAB_SQL = JOB_STATUS_SQL_CTE + """,
settled AS (
  SELECT coalesce(s.status, 'Pending') AS status, r.algorithm
  FROM requests r LEFT JOIN status s ON r.job_id = s.job_id)
SELECT status, algorithm, count(*) AS n, count(*) / (SELECT count(*) FROM requests) AS share
FROM settled GROUP BY status, algorithm
"""

ROUND_EVENT_TIMES_SQL = """
WITH t AS (
  SELECT job_id, event_time,
         epoch_us(event_time) AS us
  FROM task_events)
SELECT job_id, event_time,
       date_trunc('minute', event_time) AS minute_floor,
       CASE WHEN date_trunc('minute', event_time) = event_time THEN event_time
            ELSE date_trunc('minute', event_time) + INTERVAL 1 MINUTE END AS minute_ceil,
       make_timestamp(CASE
         WHEN (us % 900000000) * 2 > 900000000 THEN us - us % 900000000 + 900000000
         WHEN (us % 900000000) * 2 = 900000000
              AND ((us - us % 900000000) // 900000000) % 2 = 1 THEN us - us % 900000000 + 900000000
         ELSE us - us % 900000000 END) AS quarter_round,
       date_trunc('day', event_time)::TIMESTAMP AS day
FROM t
"""

JOB_TURNAROUND_SQL = JOB_STATUS_SQL_CTE + """,
done AS (
  SELECT s.job_id, min(r.created_at) AS submitted, any_value(s.last_event_time) AS finished
  FROM status s JOIN requests r ON r.job_id = s.job_id
  WHERE s.status = 'Finished' GROUP BY s.job_id),
us AS (SELECT job_id, epoch_us(finished) - epoch_us(submitted) AS d FROM done)
SELECT job_id, d / 1e6 AS total_seconds,
       CASE WHEN d >= 0 THEN d // 86400000000 END AS days,
       CASE WHEN d >= 0 THEN CAST((d % 86400000000) // 3600000000 AS INTEGER) END AS hours,
       CASE WHEN d >= 0 THEN CAST((d % 3600000000) // 60000000 AS INTEGER) END AS minutes,
       CASE WHEN d >= 0 THEN CAST((d % 60000000) // 1000000 AS INTEGER) END AS seconds,
       CASE WHEN d >= 0 THEN CAST(d % 1000000 AS INTEGER) END AS micros
FROM us
"""

TURNAROUND_BUSINESS_DAYS_SQL = JOB_STATUS_SQL_CTE + """,
done AS (
  SELECT s.job_id, min(r.created_at) AS submitted, any_value(s.last_event_time) AS finished
  FROM status s JOIN requests r ON r.job_id = s.job_id
  WHERE s.status = 'Finished' GROUP BY s.job_id)
SELECT job_id, submitted, finished,
       CASE WHEN CAST(finished AS DATE) >= CAST(submitted AS DATE)
            THEN (SELECT count(*) FROM range(CAST(submitted AS DATE), CAST(finished AS DATE),
                                             INTERVAL 1 DAY) g(d) WHERE isodow(d) <= 5)
            ELSE -(SELECT count(*) FROM range(CAST(finished AS DATE) + 1, CAST(submitted AS DATE) + 1,
                                              INTERVAL 1 DAY) g(d) WHERE isodow(d) <= 5)
       END AS business_days
FROM done
"""

TASK_STATUS_VALUE_COUNTS_SQL = """
SELECT status, count(*) AS n, count(*) / (SELECT count(*) FROM task_events) AS share
FROM task_events GROUP BY status
"""

STREAM_COMPLETIONS_SQL = TASK_STATUS_SQL + " WHERE last_event_time IS NOT NULL"

STREAM_SUBMISSIONS_HOURLY_SQL = """
SELECT date_trunc('hour', created_at) AS window_start, algorithm, count(*) AS submissions,
       count(damage_id) AS with_keys
FROM requests GROUP BY ALL
"""

JOB_STATUS_HOURLY_SQL = """
WITH ev AS (
  SELECT DISTINCT job_id, status, event_time,
         CASE status WHEN 'Pending' THEN 0 WHEN 'In Progress' THEN 1 WHEN 'Finished' THEN 2 END AS rnk
  FROM task_events WHERE job_id IS NOT NULL),
ok AS (SELECT * FROM ev WHERE rnk IS NOT NULL),
span AS (SELECT job_id, date_trunc('hour', min(event_time)) AS a,
                date_trunc('hour', max(event_time)) AS b FROM ok GROUP BY job_id),
grid AS (SELECT job_id, unnest(generate_series(a, b, INTERVAL 1 HOUR)) AS hour FROM span)
SELECT g.job_id, g.hour,
       (SELECT status FROM ok WHERE ok.job_id = g.job_id AND ok.event_time <= g.hour
        ORDER BY event_time DESC, rnk DESC LIMIT 1) AS status
FROM grid g
"""

VALIDATE_PREDICTIONS_SQL = """
WITH r AS (
  SELECT job_id, event_time, received_at, predictions AS p
  FROM task_events WHERE status = 'Finished' AND success AND NOT is_encrypted),
c AS (
  SELECT *,
    CASE WHEN p IS NULL OR NOT json_valid(p) THEN 'not_json'
         WHEN json_type(p) <> 'OBJECT'
           OR coalesce(json_type(p, '$.mileage'), '') <> 'ARRAY'
           OR coalesce(json_type(p, '$.damage'), '') <> 'ARRAY'
           OR len(list_filter(json_type(p, '$.mileage[*]'),
                              lambda t: t NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT'))) > 0
           OR len(list_filter(json_type(p, '$.damage[*]'),
                              lambda t: t NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT'))) > 0
           THEN 'missing_field'
         WHEN json_array_length(p, '$.mileage') = 0
           OR json_array_length(p, '$.mileage') <> json_array_length(p, '$.damage')
           THEN 'length_mismatch'
    END AS reason
  FROM r)
SELECT job_id, event_time, received_at, reason IS NULL AS ok, reason FROM c
"""

_NUMERIC_JSON = "('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')"

PARSE_CALLBACK_FIELDS_SQL = """
WITH t AS (
  SELECT job_id, received_at,
         CASE WHEN json_valid(callback_param) THEN callback_param END AS cp,
         CASE WHEN json_valid(evaluations) THEN evaluations END AS ev
  FROM task_events),
f AS (
  SELECT job_id, received_at,
         CASE WHEN json_type(cp, '$.damage_id') IS NOT NULL AND json_type(cp, '$.damage_id') <> 'NULL'
              THEN json_extract_string(cp, '$.damage_id') END AS damage_id,
         CASE WHEN json_type(cp, '$.damage_type_id') IN """ + _NUMERIC_JSON + """
               AND CAST(json_extract(cp, '$.damage_type_id') AS DOUBLE)
                   = floor(CAST(json_extract(cp, '$.damage_type_id') AS DOUBLE))
              THEN CAST(CAST(json_extract(cp, '$.damage_type_id') AS DOUBLE) AS BIGINT) END
           AS damage_type_id,
         CASE WHEN json_type(cp, '$.update_date_at') = 'VARCHAR'
              THEN json_extract_string(cp, '$.update_date_at') END AS stamp_text,
         CASE WHEN json_type(ev, '$.mae') IN """ + _NUMERIC_JSON + """
              THEN CAST(json_extract(ev, '$.mae') AS DOUBLE) END AS mae,
         CASE WHEN json_type(ev, '$.rmse') IN """ + _NUMERIC_JSON + """
              THEN CAST(json_extract(ev, '$.rmse') AS DOUBLE) END AS rmse
  FROM t)
SELECT job_id, received_at, damage_id, damage_type_id,
       """ + DECODE_STAMP_SQL.format(col="stamp_text") + """ AS stamp, mae, rmse
FROM f
"""

EXTEND_HISTORY_SQL_CTE = """
WITH t AS (
  SELECT job_id, event_time, predictions AS p, callback_param AS cp
  FROM task_events
  WHERE status = 'Finished' AND success AND NOT is_encrypted AND job_id IS NOT NULL
    AND json_valid(predictions) AND json_valid(callback_param)),
u AS (
  SELECT job_id, event_time,
         CAST(json_extract(p, '$.mileage') AS DOUBLE[]) AS results_mileage,
         CAST(json_extract(p, '$.damage') AS DOUBLE[]) AS results_damage,
         json_extract_string(cp, '$.damage_id') AS damage_id,
         CAST(CAST(json_extract(cp, '$.damage_type_id') AS DOUBLE) AS BIGINT) AS damage_type_id,
         json_extract_string(cp, '$.update_date_at') AS update_date_at
  FROM t
  WHERE json_type(p, '$.mileage') = 'ARRAY' AND json_type(p, '$.damage') = 'ARRAY'
    AND len(list_filter(json_type(p, '$.mileage[*]'), lambda x: x NOT IN """ + _NUMERIC_JSON + """)) = 0
    AND len(list_filter(json_type(p, '$.damage[*]'), lambda x: x NOT IN """ + _NUMERIC_JSON + """)) = 0
    AND json_type(cp, '$.damage_id') = 'VARCHAR'
    AND json_type(cp, '$.update_date_at') = 'VARCHAR'
    AND json_type(cp, '$.damage_type_id') IN """ + _NUMERIC_JSON + """
    AND CAST(json_extract(cp, '$.damage_type_id') AS DOUBLE)
        = floor(CAST(json_extract(cp, '$.damage_type_id') AS DOUBLE))),
ext AS (
  SELECT job_id, damage_id, damage_type_id, update_date_at, results_mileage, results_damage,
         event_time
  FROM (SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY event_time DESC) AS rn FROM u)
  WHERE rn = 1)
"""

EXTEND_HISTORY_SQL = EXTEND_HISTORY_SQL_CTE + "SELECT * FROM ext"

COMBINED_HISTORY_SQL = EXTEND_HISTORY_SQL_CTE + """
SELECT _id, NULL::VARCHAR AS job_id, damage_id, damage_type_id, update_date_at, results
FROM damage_outlooks
UNION ALL
SELECT NULL::VARCHAR, job_id, damage_id, damage_type_id, update_date_at,
       {'mileage': results_mileage, 'damage': results_damage}
FROM ext
"""
