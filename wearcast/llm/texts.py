"""Word patterns and table access shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# A word is a run of anything but ASCII white space (space, tab to return).
WORD = r"[^\x20\x09-\x0D]+"


def read_corpus(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One corpus table; ``root`` may lie in any store that Spark can read."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def in_written_order(docs: DataFrame) -> DataFrame:
    """The rows of a Parquet folder in the order in which Spark wrote them, over all partitions.

    A plain read deals files out by size. Files are numbered by the partition
    that wrote them, so their numbers and the rows' places give the order back.
    """
    part = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).cast("long")
    order = ["_part", "_file", "_row"]
    return (
        docs.select("*", part.alias("_part"), F.col("_metadata.file_name").alias("_file"),
                    F.col("_metadata.row_index").alias("_row"))
        .repartitionByRange(*order).sortWithinPartitions(*order).select(*docs.columns)
    )


def in_small_batches(docs: DataFrame) -> DataFrame:
    """``docs``, with its session set to hand texts to Python a few megabytes at a time.

    Spark's default of 64 MB a batch takes several times that much in each
    Python worker and again in its executor.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")
    return docs


def words(text: Column) -> Column:
    """All words of a text in order."""
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def crc_remainder(key: Column, divisor: int) -> Column:
    """crc32 of the key written as text, modulo ``divisor``: a stable split of rows."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % divisor


def rows_that_stay(docs: DataFrame, stay: DataFrame, key: str, digest: Column) -> DataFrame:
    """The rows of ``docs`` whose key and text digest are in ``stay``, one row for each such pair.

    ``stay`` has two columns, key and digest; null keys match each other.
    """
    chosen = stay.toDF("_stay_key", "_stay_digest")
    one_each = Window.partitionBy(key, "_digest").orderBy(F.lit(0))
    return (
        docs.withColumn("_digest", digest)
        .join(chosen, F.col(key).eqNullSafe(F.col("_stay_key")) & F.col("_digest").eqNullSafe(F.col("_stay_digest")), "left_semi")
        .withColumn("_copy", F.row_number().over(one_each)).where("_copy = 1")
        .select(*docs.columns)
    )
