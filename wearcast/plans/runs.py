"""Scoring runs and waiting jobs over time, rebuilt from the ledger and the callbacks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wearcast.operators.joins import asof_join, interval_join_sorted, merge_ordered
from wearcast.operators.ordering import carry_forward, with_running_totals
from wearcast.plans.tasks import JOB_STATUS_SQL_CTE, SETTLE_LEDGER_SQL, settled_ledger, task_status
from wearcast.sources import tables


def ledger_runs(spark: SparkSession, root: str, gap_minutes: float = 60) -> DataFrame:
    """The ledger's runs: a run ends where no row follows within ``gap_minutes``.

    Rows of one moment are added up first. The runs are then found in the order
    of all moments, with no task that sees them all.
    """
    finished = F.col("job_id").isNotNull() & (F.col("status") == "Finished")
    moments = settled_ledger(spark, root).groupBy("created_at").agg(
        F.count(F.lit(1)).alias("submissions"), F.count_if(F.col("job_id").isNull()).alias("no_job"),
        F.count_if(finished & F.col("success")).alias("succeeded"), F.count_if(finished & ~F.col("success")).alias("failed"))
    order = [F.col("created_at")]
    before = carry_forward(moments, order, {"_before": F.col("created_at")}, own=False)
    begins = F.col("_before").isNull() | (
        F.timestamp_diff("MICROSECOND", "_before", "created_at") > int(gap_minutes * 60_000_000))
    counts = ["submissions", "no_job", "succeeded", "failed"]
    return with_running_totals(before, order, {"run": F.when(begins, 1).otherwise(0)}).groupBy("run").agg(
        F.min("created_at").alias("started"), F.max("created_at").alias("ended"), *[F.sum(c).alias(c) for c in counts]
    ).withColumn("open", F.col("submissions") - F.col("no_job") - F.col("succeeded") - F.col("failed"))


def scoring_runs(spark: SparkSession, root: str, gap_minutes: float = 60) -> DataFrame:
    """Every past scoring run with what became of its submissions.

    Callbacks of jobs that the ledger never recorded are counted in the latest
    run that had started by then: its ledger row was probably lost.
    """
    runs = ledger_runs(spark, root, gap_minutes).checkpoint()
    known = tables.read_table(spark, root, "requests").where(F.col("job_id").isNotNull()).select("job_id")
    strangers = tables.read_table(spark, root, "task_events").where(F.col("job_id").isNotNull()).join(
        known, "job_id", "left_anti").groupBy("job_id").agg(F.min("event_time").alias("seen"))
    lost = asof_join(strangers, runs, [], "seen", "started", ["run"]).groupBy("run").agg(
        F.count(F.lit(1)).alias("unrecorded"))
    return runs.join(lost, "run", "left").select(
        "run", "started", "ended", "submissions", "no_job", "succeeded", "failed", "open",
        F.coalesce("unrecorded", F.lit(0)).alias("unrecorded"))


def waiting_periods(spark: SparkSession, root: str, patience_hours: float = 24) -> DataFrame:
    """When each job waited for its result: up to it, or for ``patience_hours`` if there is none."""
    submitted = tables.read_table(spark, root, "requests").where(F.col("job_id").isNotNull()).groupBy("job_id").agg(
        F.min("created_at").alias("started"))
    done = F.col("status") == "Finished"
    patience = F.make_dt_interval(secs=F.lit(float(patience_hours) * 3600))
    return task_status(spark, root).join(submitted, "job_id").select(
        "job_id", "started", done.alias("finished"),
        F.when(done, F.col("last_event_time")).otherwise(F.col("started") + patience).alias("ended")
    ).where(F.col("ended") > F.col("started"))


def scoring_backlog(spark: SparkSession, root: str, patience_hours: float = 24) -> DataFrame:
    """Jobs waiting for a result at the end of each hour with changes, and the most at one moment of it."""
    periods = waiting_periods(spark, root, patience_hours)
    starts = periods.select(F.col("started").alias("at"), F.lit(1).alias("s"), F.lit(0).alias("f"), F.lit(0).alias("e"))
    ends = periods.select(F.col("ended").alias("at"), F.lit(0).alias("s"), F.col("finished").cast("int").alias("f"),
                          (~F.col("finished")).cast("int").alias("e"))
    moments = starts.unionByName(ends).groupBy("at").agg(*[F.sum(c).alias(c) for c in "sfe"])
    change = F.col("s") - F.col("f") - F.col("e")
    counted = with_running_totals(moments, [F.col("at")], {"waiting": change}).withColumn("_before", F.col("waiting") - change)
    hours = counted.groupBy(F.date_trunc("hour", "at").cast("timestamp_ntz").alias("hour")).agg(
        F.sum("s").alias("started"), F.sum("f").alias("finished"), F.sum("e").alias("expired"),
        F.max_by("waiting", "at").alias("waiting"), F.max("waiting").alias("_most"),
        F.min(F.struct("at", "_before")).alias("_first"))
    # Until the first change of the hour, the jobs of the hour before still wait.
    opening = F.when(F.col("_first.at") > F.col("hour"), F.col("_first._before"))
    return hours.select("hour", "started", "finished", "expired", "waiting", F.greatest("_most", opening).alias("peak"))


def jobs_waiting_at_runs(spark: SparkSession, root: str, gap_minutes: float = 60, patience_hours: float = 24) -> DataFrame:
    """Jobs of earlier runs that were still waiting when a run started, to see what it may have submitted twice."""
    starts = ledger_runs(spark, root, gap_minutes).select("run", F.col("started").alias("run_started"))
    periods = waiting_periods(spark, root, patience_hours).select("job_id", F.col("started").alias("submitted"), "ended")
    return interval_join_sorted(starts, periods, "run_started", "submitted", "ended").where(
        (F.col("submitted") < F.col("run_started")) & (F.col("run_started") < F.col("ended"))).select(
        "run", "run_started", "job_id", "submitted")


def daily_progress(spark: SparkSession, root: str) -> DataFrame:
    """Per owner and day with changes: jobs submitted so far and jobs finished so far.

    A day without one of the two shows its last count. Jobs without an owner are left out.
    """
    requests = tables.read_table(spark, root, "requests").where(F.col("job_id").isNotNull() & F.col("user_id").isNotNull())
    jobs = requests.groupBy("job_id").agg(F.min(F.struct("created_at", "user_id")).alias("r")).select(
        "job_id", "r.user_id", F.to_date("r.created_at").alias("day"))
    done = task_status(spark, root).where(F.col("status") == "Finished").select("job_id", F.to_date("last_event_time").alias("finished"))
    so_far = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def running(rows: DataFrame, name: str) -> DataFrame:
        counted = rows.groupBy("user_id", "day").agg(F.count(F.lit(1)).alias("n"))
        return counted.select("user_id", "day", F.sum("n").over(so_far).alias(name))

    finished = jobs.drop("day").join(done, "job_id").withColumnRenamed("finished", "day")
    merged = merge_ordered(running(jobs, "submitted"), running(finished, "finished"), ["user_id"], "day", ["submitted", "finished"])
    return merged.fillna(0, subset=["submitted", "finished"])


# ------------------------------------------------------------ reference SQL

DAILY_PROGRESS_SQL = JOB_STATUS_SQL_CTE + """,
owned AS (SELECT job_id, arg_min(user_id, {'c': created_at, 'u': user_id}) AS user_id, CAST(min(created_at) AS DATE) AS submitted
          FROM requests WHERE job_id IS NOT NULL AND user_id IS NOT NULL GROUP BY job_id),
changes AS (
  SELECT user_id, submitted AS day, 1 AS s, 0 AS f FROM owned
  UNION ALL SELECT user_id, CAST(last_event_time AS DATE), 0, 1 FROM owned JOIN status USING (job_id) WHERE status = 'Finished')
SELECT user_id, day, CAST(sum(sum(s)) OVER w AS BIGINT) AS submitted, CAST(sum(sum(f)) OVER w AS BIGINT) AS finished
FROM changes GROUP BY user_id, day WINDOW w AS (PARTITION BY user_id ORDER BY day)
"""

LEDGER_RUNS_SQL_CTE = "WITH settled AS (" + SETTLE_LEDGER_SQL + """),
marked AS (
  SELECT *, coalesce(created_at - lag(created_at) OVER (ORDER BY created_at) > INTERVAL 60 MINUTE, true) AS begins
  FROM settled),
numbered AS (SELECT *, sum(CAST(begins AS INT)) OVER (ORDER BY created_at RANGE UNBOUNDED PRECEDING) AS run FROM marked),
runs AS (
  SELECT CAST(run AS BIGINT) AS run, min(created_at) AS started, max(created_at) AS ended, count(*) AS submissions,
         count(*) FILTER (WHERE job_id IS NULL) AS no_job,
         count(*) FILTER (WHERE job_id IS NOT NULL AND status = 'Finished' AND success) AS succeeded,
         count(*) FILTER (WHERE job_id IS NOT NULL AND status = 'Finished' AND NOT success) AS failed
  FROM numbered GROUP BY run)
"""

SCORING_RUNS_SQL = LEDGER_RUNS_SQL_CTE + """,
strangers AS (
  SELECT job_id, min(event_time) AS seen FROM task_events
  WHERE job_id IS NOT NULL AND job_id NOT IN (SELECT job_id FROM requests WHERE job_id IS NOT NULL) GROUP BY job_id),
lost AS (SELECT (SELECT max(run) FROM runs WHERE started <= seen) AS run FROM strangers)
SELECT run, started, ended, submissions, no_job, succeeded, failed, submissions - no_job - succeeded - failed AS open,
       (SELECT count(*) FROM lost WHERE lost.run = runs.run) AS unrecorded
FROM runs
"""

WAITING_PERIODS_SQL_CTE = """,
first AS (SELECT job_id, min(created_at) AS started FROM requests WHERE job_id IS NOT NULL GROUP BY job_id),
periods AS (
  SELECT * FROM (
    SELECT job_id, started, status = 'Finished' AS finished,
           CASE WHEN status = 'Finished' THEN last_event_time ELSE started + INTERVAL 24 HOUR END AS ended
    FROM waiting JOIN first USING (job_id))
  WHERE ended > started)
"""

SCORING_BACKLOG_SQL = JOB_STATUS_SQL_CTE + ", waiting AS (SELECT * FROM status)" + WAITING_PERIODS_SQL_CTE + """,
changes AS (
  SELECT started AS t, 1 AS s, 0 AS f, 0 AS e FROM periods
  UNION ALL SELECT ended, 0, CAST(finished AS INT), CAST(NOT finished AS INT) FROM periods),
moments AS (SELECT t, sum(s) AS s, sum(f) AS f, sum(e) AS e FROM changes GROUP BY t),
counted AS (SELECT *, date_trunc('hour', t) AS hour, sum(s - f - e) OVER (ORDER BY t) AS n FROM moments),
opening AS (SELECT hour, min_by(n - s + f + e, t) AS n, min(t) AS t FROM counted GROUP BY hour)
SELECT hour, CAST(sum(s) AS BIGINT) AS started, CAST(sum(f) AS BIGINT) AS finished, CAST(sum(e) AS BIGINT) AS expired,
       CAST(max_by(c.n, c.t) AS BIGINT) AS waiting,
       CAST(greatest(max(c.n), any_value(CASE WHEN o.t > hour THEN o.n END)) AS BIGINT) AS peak
FROM counted c JOIN opening o USING (hour) GROUP BY hour
"""

JOBS_WAITING_AT_RUNS_SQL = LEDGER_RUNS_SQL_CTE + """,
waiting AS (SELECT job_id, any_value(status) AS status, any_value(last_event_time) AS last_event_time
            FROM settled WHERE job_id IS NOT NULL GROUP BY job_id)""" + WAITING_PERIODS_SQL_CTE + """
SELECT run, runs.started AS run_started, job_id, p.started AS submitted
FROM runs JOIN periods p ON p.started < runs.started AND runs.started < p.ended
"""
