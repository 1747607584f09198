"""Maintenance of the damage document collection from export files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wearcast import schemas
from wearcast.session import scratch_folder
from wearcast.sources import exports, tables
from wearcast.sources.versions import publish_version, read_latest


def decode_damage_exports(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Export lines decoded into the document schema; broken lines quarantined.

    Broken lines (empty, truncated, not an object, no id) are written with
    their line_id to a quarantine folder; the decoded documents are returned.
    """
    decoded = exports.decode_lines(tables.read_table(spark, root, "damage_exports"))
    target = quarantine or scratch_folder(spark, "quarantine-exports")
    exports.broken_lines(decoded).write.mode("errorifexists").parquet(target)
    return exports.decoded_documents(decoded)


DOC_COLUMNS = [f.name for f in schemas.COMPONENT_DAMAGES.fields]


def merge_documents(collection: DataFrame, exported: DataFrame) -> DataFrame:
    """The newest version of every document among the collection and exports.

    Latest updated_at wins (null is oldest); on ties the collection row wins,
    then the latest export batch, then the highest line. Every candidate of
    an id meets in one window partition; an id has only a few versions.
    """
    current = collection.select(*DOC_COLUMNS, F.lit(1).alias("_own"),
                                F.lit(None).cast("timestamp_ntz").alias("_batch"),
                                F.lit(None).cast("bigint").alias("_line"))
    incoming = exported.select(*DOC_COLUMNS, F.lit(0).alias("_own"),
                               F.col("exported_at").alias("_batch"),
                               F.col("line_id").alias("_line"))
    both = current.unionByName(incoming)
    w = Window.partitionBy("_id").orderBy(
        F.desc_nulls_last("updated_at"), F.desc("_own"), F.desc_nulls_last("_batch"),
        F.desc_nulls_last("_line"),
    )
    ranked = both.withColumn("_r", F.row_number().over(w))
    return ranked.where(F.col("_r") == 1).select(*DOC_COLUMNS)


def upsert_damage_exports(spark: SparkSession, root: str, collection_dir: str | None = None) -> DataFrame:
    """Merge decoded exports into the collection and publish a new version.

    The newest version in ``collection_dir`` is merged into; the stored table
    is the starting point of a collection that has none yet.
    """
    decoded = exports.decoded_documents(
        exports.decode_lines(tables.read_table(spark, root, "damage_exports"))
    )
    target = collection_dir or scratch_folder(spark, "damage-collection")
    current = read_latest(spark, target, schemas.COMPONENT_DAMAGES)
    merged = merge_documents(tables.damage_documents(spark, root) if current is None else current, decoded)
    return publish_version(merged, target)


def truncate_documents_at(spark: SparkSession, collection_dir: str) -> DataFrame:
    """Empty a versioned damage collection and report how many documents it held.

    The count is taken from the current version; an empty version with the
    same schema is then published on top, so readers of the newest version
    see an empty collection and nothing is deleted.
    """
    current = read_latest(spark, collection_dir, schemas.COMPONENT_DAMAGES)
    removed = current.count() if current is not None else 0
    publish_version(spark.createDataFrame([], schemas.COMPONENT_DAMAGES), collection_dir)
    return spark.createDataFrame([(removed,)], "removed bigint")
