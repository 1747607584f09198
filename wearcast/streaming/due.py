"""The due rule over a stream of new and updated damage documents.

Each micro-batch of documents is checked, joined to the static vehicle,
component and projection tables, and tested with the same rule as the batch
job. Each batch writes its due rows and
the ids it saw under its batch id; a replayed batch appends the same rows
again, which the reader removes, and a document seen again later is judged
by its newest version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast import schemas
from wearcast.plans import projections


def run_due_stream(spark: SparkSession, source_dir: str, root: str, out_dir: str,
                   user=None, threshold=projections.DEFAULT_THRESHOLD, history: str = "all",
                   files_per_batch: int = 1, cold_start: bool = False) -> None:
    """Judge every document file now in ``source_dir`` and stop (restartable)."""
    base = out_dir.rstrip("/")
    past = projections.load_projection_history(spark, root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        series = projections.series_with_checks(spark, root, user, documents=batch)
        due = projections.apply_due_rule(series, past, threshold, history, cold_start)
        due.select(projections.DUE_COLUMNS).withColumn("batch", F.lit(batch_id)).write.mode(
            "append").parquet(f"{base}/due/batch={batch_id}")
        batch.select(F.col("_id").alias("damage_id")).distinct().withColumn(
            "batch", F.lit(batch_id)).write.mode("append").parquet(f"{base}/seen/batch={batch_id}")

    docs = (spark.readStream.schema(schemas.COMPONENT_DAMAGES)
            .option("maxFilesPerTrigger", str(files_per_batch)).parquet(source_dir))
    q = (docs.writeStream.foreachBatch(handle)
         .option("checkpointLocation", f"{base}/_checkpoints/due")
         .trigger(availableNow=True).start())
    q.awaitTermination()


def streamed_due(spark: SparkSession, out_dir: str) -> DataFrame:
    """Due rows from the newest batch that carried each document."""
    base = out_dir.rstrip("/")
    seen = spark.read.parquet(f"{base}/seen").groupBy("damage_id").agg(F.max("batch").alias("batch"))
    due = spark.read.parquet(f"{base}/due").dropDuplicates()
    return due.join(seen, ["damage_id", "batch"], "left_semi").select(projections.DUE_COLUMNS)
