"""Job turnaround in daily summaries that can be added up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.functions.temporal import micros_since_epoch
from wearcast.plans.tasks import finished_jobs
from wearcast.session import scratch_folder
from wearcast.sources.versions import publish_version

# Ranks read from a summary are off by about 0.4% of the jobs.
SKETCH_SIZE = 800
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def daily_summaries(jobs: DataFrame) -> DataFrame:
    """One row per day: number of jobs, their total time, and a quantile sketch of bounded size."""
    micros = micros_since_epoch(F.col("finished")) - micros_since_epoch(F.col("submitted"))
    return jobs.select(F.to_date("finished").alias("day"), micros.alias("micros")).groupBy("day").agg(
        F.count(F.lit(1)).alias("jobs"), F.sum(F.col("micros").cast("decimal(38,0)")).alias("micros"),
        F.kll_sketch_agg_double(F.col("micros") / F.lit(1e6), SKETCH_SIZE).alias("sketch"))


def add_up(summaries: DataFrame, period: str = "month") -> DataFrame:
    """Figures for longer periods, from summaries alone: ``jobs`` and the mean are exact."""
    start = F.to_date(F.date_trunc(period, "day"))
    whole = summaries.groupBy(start.alias(period)).agg(
        F.sum("jobs").alias("jobs"), F.sum("micros").alias("micros"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    return whole.select(
        period, "jobs", (F.col("micros").cast("double") / F.col("jobs") / F.lit(1e6)).alias("mean_seconds"),
        *[F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in QUANTILES.items()])


def turnaround_rollup(spark: SparkSession, root: str, summary_dir: str | None = None) -> DataFrame:
    """Turnaround per month, from daily summaries published below ``summary_dir``."""
    stored = publish_version(daily_summaries(finished_jobs(spark, root)), summary_dir or scratch_folder(spark, "turnaround"))
    return add_up(stored)
