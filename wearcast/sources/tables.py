"""Typed readers of the fleet tables.

Each table lives as Parquet under a root folder as ``<root>/<name>.parquet``.
Readers apply the declared schemas from :mod:`wearcast.schemas`; relational
tables whose jobs bind columns by position are read by position, so renamed
source columns do not break the jobs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast import schemas
from wearcast.functions.arrays import nan_to_null_elements


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one fleet table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


def read_positional(spark: SparkSession, path: str, positions) -> DataFrame:
    """Select columns by position and give them the declared names and types.

    The file footer supplies the physical names; nothing else of the source
    naming is relied on. Selecting by the physical name keeps column pruning
    and filter pushdown working.
    """
    raw = spark.read.parquet(path)
    fields = raw.schema.fields
    if len(fields) <= max(p for p, _, _ in positions):
        raise ValueError(f"{path} has {len(fields)} columns, fewer than the jobs need")
    cols = []
    for pos, name, dtype in positions:
        field = fields[pos]
        col = F.col(f"`{field.name}`")
        if field.dataType != dtype:
            col = col.cast(dtype)
        cols.append(col.alias(name))
    return raw.select(cols)


def tenant_condition(user_col: Column, user) -> Column | None:
    return None if user is None else user_col == F.lit(user).cast("bigint")


def vehicles_positional(spark: SparkSession, root: str, user=None) -> DataFrame:
    """Vehicle columns 0, 1, 6 and 10 as vehicle_id, slug, user_id, updated_at.

    With ``user`` set, only that tenant's vehicles are read; the predicate is
    pushed to the Parquet scan. A null user_id never matches.
    """
    df = read_positional(spark, table_path(root, "vehicles"), schemas.VEHICLE_POSITIONS)
    cond = tenant_condition(F.col("user_id"), user)
    return df if cond is None else df.where(cond)


def components_positional(spark: SparkSession, root: str) -> DataFrame:
    """Installed components: columns 0, 1 and 2 by position."""
    return read_positional(
        spark, table_path(root, "component_type_vehicle"), schemas.COMPONENT_POSITIONS
    )


def damage_documents(spark: SparkSession, root: str) -> DataFrame:
    """Raw damage documents with the declared nested schema."""
    return read_table(spark, root, "component_damages")


def flatten_damage_documents(docs: DataFrame) -> DataFrame:
    """Keep what scoring needs from damage documents.

    Bounds (the ``lower_damage``/``upper_damage`` fields of every map entry)
    and the document's own times are dropped, NaN readings become null, and
    the damages map goes from type key to the damage array alone.
    """
    return docs.select(
        "_id",
        "component_type_vehicle_id",
        "damages_types",
        nan_to_null_elements(F.col("mileages")).alias("mileages"),
        F.transform_values("damages", lambda _k, v: v["damage"]).alias("damages"),
    )


def load_vehicles_positional(spark: SparkSession, root: str, user=None) -> DataFrame:
    """The vehicle columns the jobs use, optionally for one tenant."""
    return vehicles_positional(spark, root, user)


def load_component_damages(spark: SparkSession, root: str) -> DataFrame:
    """The damage collection as a typed, flat table without bounds or times."""
    return flatten_damage_documents(damage_documents(spark, root))
