"""Settle job status from the callback stream.

Two queries read the same callback folder. One keeps every raw callback
(so a batch run can still recover callbacks that arrive too late). The
other drops redelivered copies of a callback (same job_id, status,
event_time and content) within a 2-hour event-time watermark, which bounds Spark's state, and in each
micro-batch writes the batch's partial job states and the ledger rows whose
status it changes. The current status is the merge of all partial states.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast import schemas
from wearcast.functions.temporal import as_instant
from wearcast.plans import tasks

WATERMARK = "2 hours"
# Partial states are stored by a hash of the job, so a batch reads only the parts it touches.
PARTS = 8


def _paths(out_dir: str) -> dict[str, str]:
    base = out_dir.rstrip("/")
    return {
        "raw": f"{base}/raw",
        "partials": f"{base}/partials",
        "ledger": f"{base}/ledger_changes",
        "raw_ckpt": f"{base}/_checkpoints/raw",
        "settle_ckpt": f"{base}/_checkpoints/settle",
    }


def _settle_batch(spark: SparkSession, requests: DataFrame, paths: dict[str, str]):
    def handle(batch: DataFrame, batch_id: int) -> None:
        # Output is appended under the batch id; a replayed batch appends the
        # same rows again, which the readers' merges absorb.
        partial = tasks.job_partials(batch).withColumn("part", F.pmod(F.xxhash64("job_id"), F.lit(PARTS)).cast("int"))
        partial.repartition("part").write.mode("append").partitionBy("part").parquet(
            f"{paths['partials']}/batch={batch_id}")
        touched = partial.select("job_id")
        parts = [r.part for r in partial.select("part").distinct().collect()]
        states = spark.read.parquet(paths["partials"]).where(F.col("part").isin(parts)).join(
            touched, "job_id", "left_semi")
        current = tasks.present_state(tasks.merge_partials(states.drop("batch", "part")))
        rows = requests.join(touched, "job_id", "left_semi")
        changed = tasks.settle(rows, current).withColumn("batch", F.lit(batch_id))
        changed.write.mode("append").parquet(f"{paths['ledger']}/batch={batch_id}")

    return handle


def run_completion_stream(spark: SparkSession, source_dir: str, requests: DataFrame,
                          out_dir: str, files_per_batch: int = 1) -> None:
    """Process all callbacks now in ``source_dir`` and stop (restartable)."""
    paths = _paths(out_dir)
    events = (spark.readStream.schema(schemas.TASK_EVENTS)
              .option("maxFilesPerTrigger", str(files_per_batch)).parquet(source_dir))
    raw = (events.writeStream.format("parquet").option("path", paths["raw"])
           .option("checkpointLocation", paths["raw_ckpt"]).trigger(availableNow=True).start())
    # Watermarks need zone-aware times; the instant of the UTC wall time is used.
    # Exact copies are dropped by key and a hash of their content; a
    # redelivery that differs in content passes on, and the merge of partial
    # states picks between them as the batch job does.
    content = F.xxhash64("success", "error", "is_encrypted", "predictions", "evaluations",
                         "callback_param")
    deduped = (events.withColumn("_event_instant", as_instant(F.col("event_time")))
               .withColumn("_content", content)
               .withWatermark("_event_instant", WATERMARK)
               .dropDuplicatesWithinWatermark(["job_id", "status", "event_time", "_content"])
               .drop("_event_instant", "_content"))
    settle = (deduped.writeStream.foreachBatch(_settle_batch(spark, requests, paths))
              .option("checkpointLocation", paths["settle_ckpt"]).trigger(availableNow=True)
              .start())
    raw.awaitTermination()
    settle.awaitTermination()


def streamed_status(spark: SparkSession, out_dir: str, requests: DataFrame) -> DataFrame:
    """Current status of every ledger job that has received a callback."""
    paths = _paths(out_dir)
    partials = spark.read.parquet(paths["partials"]).drop("batch", "part")
    jobs = requests.where(F.col("job_id").isNotNull()).select("job_id").distinct()
    merged = tasks.merge_partials(partials).join(jobs, "job_id", "left_semi")
    return tasks.present_state(merged)


def streamed_ledger_changes(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest settled version of each ledger row touched by the stream."""
    rows = spark.read.parquet(_paths(out_dir)["ledger"])
    latest = rows.groupBy("request_id").agg(F.max("batch").alias("batch"))
    return rows.join(latest, ["request_id", "batch"], "left_semi").drop("batch").distinct()


def raw_callbacks(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every callback the stream has received, late ones included."""
    return spark.read.schema(schemas.TASK_EVENTS).parquet(_paths(out_dir)["raw"])
