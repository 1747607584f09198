"""Alarms for submitted jobs that wait too long for their result.

Ledger and callbacks are read as streams. Spark's state store keeps the
earliest submission and answer of every job, and hands each micro-batch the
jobs it touched. Jobs without an answer whose deadline still lies ahead are
passed on from batch to batch, so a batch works on its own jobs and those whose
time may be up. Event time is the latest time seen in either stream.

No row is ever too late: an alarm is withdrawn when a callback that arrives
later shows an answer in time. The output is a log of alarms and withdrawals
with the number of their batch. A late row may repeat an alarm or withdraw one
that was never raised; neither changes which alarms stand, nor does a replayed
batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast import schemas
from wearcast.functions.temporal import from_epoch_micros, micros_since_epoch
from wearcast.session import scratch_folder
from wearcast.sources.versions import path_exists

# Times are microseconds since the epoch; ``latest`` is the newest time seen with the job.
JOBS = "job_id string, submitted long, answered long, latest long"
CHANGES = "job_id string, number long, submitted long, answered long, waiting boolean"


def earliest_times(rows: DataFrame) -> DataFrame:
    """Each job's first submission and first answer."""
    return rows.groupBy("job_id").agg(
        F.min("submitted").alias("submitted"), F.min("answered").alias("answered"), F.max("latest").alias("latest"))


def publish_alarms(spark: SparkSession, out_dir: str, wait: int):
    """Logs the alarms that a batch raises, changes or withdraws, and passes on the jobs that may still get one."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        touched, last = batch.persist(), f"{out_dir}/open/{batch_id - 1}"
        before = spark.read.schema(JOBS).parquet(last) if path_exists(spark, last) else touched.where(F.lit(False))
        jobs = earliest_times(touched.unionByName(before)).persist()
        reached_before, reached = before.agg(F.max("latest")).scalar(), jobs.agg(F.max("latest")).scalar()
        deadline = F.col("submitted") + wait
        waiting = F.col("answered").isNull() | (F.col("answered") > deadline)
        # Only a job whose deadline had passed before can have an alarm to withdraw.
        jobs.where((deadline <= reached) & (waiting | (deadline <= reached_before))).select(
            "job_id", F.lit(batch_id).cast("long").alias("number"), "submitted", "answered", waiting.alias("waiting")
        ).write.mode("append").parquet(f"{out_dir}/alarms")
        # The job with the newest time goes along to tell how far the streams have come.
        jobs.where((deadline > reached) & waiting | (F.col("latest") == reached)).write.mode("append").parquet(
            f"{out_dir}/open/{batch_id}")
        jobs.unpersist()
        touched.unpersist()

    return handle


def run_unanswered_stream(spark: SparkSession, requests: str, events: str, out_dir: str, wait_hours: float = 2,
                          files_per_batch: int = 100) -> None:
    """Process all files now at ``requests`` and ``events`` and stop; a restart goes on from there."""
    def stream(schema, path):
        return spark.readStream.schema(schema).option("maxFilesPerTrigger", str(files_per_batch)).parquet(path)

    none = F.lit(None).cast("long")
    submitted = stream(schemas.REQUESTS, requests).withColumn("latest", micros_since_epoch(F.col("created_at"))).select(
        "job_id", F.when(F.col("job_id").isNotNull(), F.col("latest")).alias("submitted"), none.alias("answered"), "latest")
    answered = stream(schemas.TASK_EVENTS, events).withColumn("latest", micros_since_epoch(F.col("event_time"))).select(
        "job_id", none.alias("submitted"), F.when(F.col("status") == "Finished", F.col("latest")).alias("answered"), "latest")
    # Rows that say nothing about a job only move event time, together under a null id.
    job = F.when(F.coalesce("submitted", "answered").isNotNull(), F.col("job_id"))
    changes = earliest_times(submitted.unionByName(answered).withColumn("job_id", job))
    changes.writeStream.outputMode("update").foreachBatch(
        publish_alarms(spark, out_dir, int(wait_hours * 3_600_000_000))).option(
        "checkpointLocation", f"{out_dir}/_checkpoint").trigger(availableNow=True).start().awaitTermination()


def unanswered_jobs(spark: SparkSession, out_dir: str, wait_hours: float = 2) -> DataFrame:
    """Jobs whose alarm stands, by their latest change."""
    log = f"{out_dir}/alarms"
    changes = spark.read.schema(CHANGES).parquet(log) if path_exists(spark, log) else spark.createDataFrame([], CHANGES)
    latest = changes.groupBy("job_id").agg(
        F.max_by(F.struct("submitted", "answered", "waiting"), "number").alias("s")).where("s.waiting")
    return latest.select(
        "job_id", from_epoch_micros(F.col("s.submitted")).alias("submitted"),
        from_epoch_micros(F.col("s.submitted") + int(wait_hours * 3_600_000_000)).alias("deadline"),
        from_epoch_micros(F.col("s.answered")).alias("answered_at"))


def stream_unanswered_jobs(spark: SparkSession, root: str, wait_hours: float = 2, out_dir: str | None = None) -> DataFrame:
    """Jobs without an answer in time, from the ledger and the callbacks read as streams."""
    out = out_dir or scratch_folder(spark, "unanswered-jobs")
    # Written as patterns: a stream reads a single file only if it is found by one.
    run_unanswered_stream(spark, f"{root}/requests.parque[t]", f"{root}/task_events.parque[t]", out, wait_hours)
    return unanswered_jobs(spark, out, wait_hours)


# ------------------------------------------------------------ reference SQL

UNANSWERED_JOBS_SQL = """
WITH s AS (SELECT job_id, min(created_at) AS submitted FROM requests WHERE job_id IS NOT NULL GROUP BY job_id),
a AS (SELECT job_id, min(event_time) AS answered_at FROM task_events WHERE status = 'Finished' GROUP BY job_id),
j AS (SELECT job_id, submitted, submitted + INTERVAL 2 HOUR AS deadline, answered_at FROM s LEFT JOIN a USING (job_id)),
t AS (SELECT greatest((SELECT max(created_at) FROM requests), (SELECT max(event_time) FROM task_events)) AS latest)
SELECT job_id, submitted, deadline, answered_at FROM j, t
WHERE deadline <= latest AND (answered_at IS NULL OR answered_at > deadline)
"""
