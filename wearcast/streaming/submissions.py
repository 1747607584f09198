"""Hourly ledger submissions per algorithm as the ledger grows.

Tumbling one-hour event-time windows on ``created_at`` (start included, end
excluded). Spark keeps the count of every window and algorithm, one small row
each, and hands each micro-batch the counts it changed; no row is ever too
late. A window is published once the newest submission lies ``DELAY`` behind
its end, and again, corrected, when a late row changes it. The current table is
the newest count of every window, open ones included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast import schemas
from wearcast.functions.temporal import as_instant, as_wall_time
from wearcast.sources.versions import path_exists

DELAY = "INTERVAL 10 MINUTES"
KEYS = ["window_start", "algorithm"]
COUNTS = ["submissions", "with_keys"]


def newest_counts(updates: DataFrame) -> DataFrame:
    """The last count of every window; a replayed batch repeats its rows and changes nothing."""
    return updates.groupBy(*KEYS).agg(F.max_by(F.struct("window_end", "latest", *COUNTS), "batch").alias("c")).select(
        *KEYS, "c.*")


def _sink(spark: SparkSession, base: str):
    """Publishes from a batch's own windows and those the batch before left open, so its cost doesn't grow with age.

    The window of the newest submission is always open, so these also tell how far the ledger has come.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        changed = batch.withColumn("batch", F.lit(batch_id)).persist()
        changed.write.mode("append").parquet(f"{base}/windows")
        before = f"{base}/open/{batch_id - 1}"
        if path_exists(spark, before):
            changed_or_open = changed.unionByName(spark.read.schema(changed.schema).parquet(before))
        else:
            changed_or_open = changed
        counts = newest_counts(changed_or_open).withColumn("batch", F.lit(batch_id)).persist()
        reached = counts.agg(F.max("latest")).scalar()
        closed = F.coalesce(F.col("window_end") + F.expr(DELAY) <= reached, F.lit(False))
        # A replayed batch appends the same rows again, which the readers absorb.
        counts.where(closed).select(*KEYS, *COUNTS, "batch").write.mode("append").parquet(f"{base}/published")
        counts.where(~closed).write.mode("append").parquet(f"{base}/open/{batch_id}")
        counts.unpersist()
        changed.unpersist()

    return handle


def hourly_counts(requests: DataFrame) -> DataFrame:
    # Event-time windows need zone-aware times; hours of UTC wall time and of
    # its instant coincide.
    timed = requests.withColumn("_instant", as_instant(F.col("created_at")))
    agg = timed.groupBy(F.window("_instant", "1 hour"), "algorithm").agg(
        F.count(F.lit(1)).alias("submissions"), F.count("damage_id").alias("with_keys"),
        F.max("created_at").alias("latest"))
    return agg.select(
        as_wall_time(F.col("window.start")).alias("window_start"),
        as_wall_time(F.col("window.end")).alias("window_end"),
        "algorithm", "latest", *COUNTS,
    )


def run_submission_stream(spark: SparkSession, source_dir: str, out_dir: str,
                          files_per_batch: int = 1) -> None:
    """Count all ledger rows now in ``source_dir`` and stop (restartable)."""
    base = out_dir.rstrip("/")
    stream = (spark.readStream.schema(schemas.REQUESTS)
              .option("maxFilesPerTrigger", str(files_per_batch)).parquet(source_dir))
    q = (hourly_counts(stream).writeStream.outputMode("update")
         .foreachBatch(_sink(spark, base))
         .option("checkpointLocation", f"{base}/_checkpoints/hourly")
         .trigger(availableNow=True).start())
    q.awaitTermination()


def streamed_hourly(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest count of every (window, algorithm) the stream has seen."""
    return newest_counts(spark.read.parquet(f"{out_dir.rstrip('/')}/windows")).select(*KEYS, *COUNTS)


def published_hourly(spark: SparkSession, out_dir: str) -> DataFrame:
    """Closed windows as they were published, with the batch that did; corrections follow as new rows."""
    return spark.read.parquet(f"{out_dir.rstrip('/')}/published").dropDuplicates([*KEYS, "batch"])
