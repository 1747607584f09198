"""Global positions, top-k with ties, and per-group head and tail."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearcast.session import checkpoint_root


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Number rows 0, 1, 2 ... in a total ``order`` without a single-task window.

    The rows are range-partitioned by the sort, checkpointed so the partition
    contents are fixed, counted per partition (one small row per partition),
    and each row gets its partition's offset plus its index within it.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    sorted_rows = (
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = sorted_rows.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    offsets = sizes.select(
        "_pid",
        "_first",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    ).fillna(0, subset=["_offset"])
    return (
        sorted_rows.join(F.broadcast(offsets), "_pid")
        .withColumn(name, F.col("_offset") + F.col("_mid") - F.col("_first"))
        .drop("_pid", "_mid", "_first", "_offset")
    )


def with_running_totals(df: DataFrame, order: list[Column], totals: dict[str, Column]) -> DataFrame:
    """Running sums in a total ``order``, the row itself included; ``totals`` names what to add up.

    Built like :func:`with_position`: each range of the sort adds up its own
    rows, and the totals of the ranges before it are added.
    """
    checkpoint_root(df.sparkSession)
    sorted_rows = (
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sums = sorted_rows.groupBy("_pid").agg(*[F.sum(c).alias(n) for n, c in totals.items()])
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("_pid", *[F.coalesce(F.sum(n).over(before), F.lit(0)).alias(f"_before_{n}") for n in totals])
    within = Window.partitionBy("_pid").orderBy("_mid").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        sorted_rows.join(F.broadcast(offsets), "_pid")
        .withColumns({n: F.col(f"_before_{n}") + F.sum(c).over(within) for n, c in totals.items()})
        .drop("_pid", "_mid", *[f"_before_{n}" for n in totals])
    )


def carry_forward(df: DataFrame, order: list[Column], carried: dict[str, Column], own: bool = True) -> DataFrame:
    """The last non-null value of each ``carried`` column so far in a total ``order``.

    ``own`` says whether a row's own value counts. Built like
    :func:`with_position`: each range of the sort looks back over its own rows,
    and before the first value there, over the last values of the ranges
    before it, which are one small row per range.
    """
    checkpoint_root(df.sparkSession)
    sorted_rows = (
        df.withColumns({f"_v_{n}": c for n, c in carried.items()}).orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    ends = sorted_rows.groupBy("_pid").agg(*[
        F.max_by(f"_v_{n}", F.when(F.col(f"_v_{n}").isNotNull(), F.col("_mid"))).alias(f"_e_{n}") for n in carried])
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    earlier = ends.select("_pid", *[F.last(f"_e_{n}", ignorenulls=True).over(before).alias(f"_e_{n}") for n in carried])
    within = Window.partitionBy("_pid").orderBy("_mid").rowsBetween(
        Window.unboundedPreceding, Window.currentRow if own else -1)
    return (
        sorted_rows.join(F.broadcast(earlier), "_pid")
        .withColumns({n: F.coalesce(F.last(f"_v_{n}", ignorenulls=True).over(within), f"_e_{n}") for n in carried})
        .drop("_pid", "_mid", *[f"{p}{n}" for n in carried for p in ("_v_", "_e_")])
    )


def top_with_ties(df: DataFrame, value: str, k: int) -> DataFrame:
    """Rows whose ``value`` is at least the k-th highest row's value.

    The cut-off comes from a fused sort-and-limit (each partition keeps its
    own top k), so only k values reach the driver.
    """
    top = df.where(F.col(value).isNotNull()).orderBy(F.desc(value)).limit(k).select(value)
    cut = top.agg(F.min(value)).first()[0]
    if cut is None:
        return df.limit(0)
    return df.where(F.col(value) >= F.lit(cut))


def nth_row_per_group(df: DataFrame, group: list[str], order: list[str], n: int) -> DataFrame:
    """The ``n``-th row of each group in ``order``, from 0; negative from the end. Short groups have none.

    Only the first (or last) ``n`` rows of each task's share of a group are shuffled.
    """
    keys = [F.col(c).asc() if n >= 0 else F.col(c).desc() for c in order]
    place = n + 1 if n >= 0 else -n
    numbered = df.withColumn("_r", F.row_number().over(Window.partitionBy(*group).orderBy(*keys)))
    return numbered.where(F.col("_r") <= place).where(F.col("_r") == place).drop("_r")


def last_rows_per_group(df: DataFrame, group: list[str], order: list[str], n: int,
                        salt_buckets: int = 32, salt_col: str | None = None) -> DataFrame:
    """The last ``n`` rows of each group in ``order`` (ascending), all if fewer.

    A hot group is split into ``salt_buckets`` slices by a hash of
    ``salt_col``; each slice keeps its own last ``n`` rows, and the final pick
    runs over at most ``salt_buckets * n`` survivors per group.
    """
    keyed = df.withColumn(
        "_salt", F.pmod(F.xxhash64(F.col(salt_col or order[-1])), F.lit(salt_buckets))
    )
    desc = [F.col(c).desc() for c in order]
    first_round = keyed.withColumn(
        "_r", F.row_number().over(Window.partitionBy(*group, "_salt").orderBy(*desc))
    ).where(F.col("_r") <= n)
    second = first_round.withColumn(
        "_r", F.row_number().over(Window.partitionBy(*group).orderBy(*desc))
    ).where(F.col("_r") <= n)
    return second.drop("_salt", "_r")
