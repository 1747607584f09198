"""Versioned and append-only tables on plain files.

Plain Parquet has no transactions, so a table that is rewritten as a whole
gets a new version folder per run (readers take the newest), and an
append-only table takes only rows whose key it does not hold yet. Both are
safe to rerun.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def new_version_name() -> str:
    """Sortable by creation time; unique across concurrent writers."""
    return f"v{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def publish_version(df: DataFrame, table_dir: str) -> DataFrame:
    """Write ``df`` as the newest version of the table and return it."""
    spark = df.sparkSession
    target = f"{table_dir.rstrip('/')}/{new_version_name()}"
    df.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def latest_version(spark: SparkSession, table_dir: str) -> str | None:
    versions = [v for v in list_children(spark, table_dir) if v.startswith("v")]
    return f"{table_dir.rstrip('/')}/{versions[-1]}" if versions else None


def read_latest(spark: SparkSession, table_dir: str, schema=None) -> DataFrame | None:
    path = latest_version(spark, table_dir)
    if path is None:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def append_new(df: DataFrame, table_dir: str, key: list[str], written: Observation | None = None) -> DataFrame:
    """Append the rows of ``df`` whose key the table lacks; return the table.

    ``written`` observes the number of new ``rows`` while they are written.
    """
    spark = df.sparkSession
    if path_exists(spark, table_dir):
        held = spark.read.schema(df.schema).parquet(table_dir).select(*key).distinct()
        df = df.join(held, key, "left_anti")
    if written is not None:
        df = df.observe(written, F.count(F.lit(1)).alias("rows"))
    df.write.mode("append").parquet(table_dir)
    return spark.read.schema(df.schema).parquet(table_dir)
