"""Mix sources to target weights along a time-varying curriculum.

Each source has a weight and a schedule that says how that weight is spread
over the training run. The schedule is integrated to a cumulative token
demand; a document's place in its source's token stream is inverted through
that demand into a training position between 0 and 1. Sorting by position
gives a corpus in which every stretch follows the scheduled proportions.

Sources in code-point order (null last) take the weights in turn. Together
they take ``budget`` times all words. A target stops at ``most_passes`` times
its source's words; what is left over goes to the other sources by weight.
A source's documents are read in a fixed pseudo-random order, again from the
start after each full pass, and the document that reaches the target is cut
there, so that the words taken equal the target to within one word.

Defined cases: a null text has size 0 and is never taken; a null source is a
source of its own; a null id is ordered first; repeated rows are documents of
their own; an empty table gives an empty result. Columns other than id, text
and source are ignored. Ties in the pseudo-random order are broken by id, text
size and text hash; fully equal rows are interchangeable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wearcast.llm.texts import WORD, read_corpus
from wearcast.session import checkpoint_root

WEIGHTS = (5.0, 2.0, 1.0)
# Tilt of each weight's schedule, from -1 (all early) to 1 (all late): lightly
# weighted sources open the run, heavily weighted ones close it.
TILTS = (0.5, 0.0, -0.5)
SLICES = 1024


def source_targets(sizes: DataFrame, weights=WEIGHTS, tilts=TILTS, budget: float = 1.5,
                   most_passes: float = 2.0) -> DataFrame:
    """Target words of every source: ``source, source_size, target, tilt``.

    One row per source goes through the windows here, never the documents.
    With all sources filled up to a common level per weight, the level is the
    largest one that any split into capped and open sources asks for.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    everything = Window.partitionBy(F.lit(0))
    place = (F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    pick = lambda values: F.element_at(F.array(*[F.lit(float(v)) for v in values]), (F.col("place") + 1).cast("int"))
    weighted = (
        totals.withColumn("place", place)
        .withColumn("weight", pick(weights)).withColumn("tilt", pick(tilts))
        .withColumn("cap", F.col("source_size") * F.lit(float(most_passes)))
        .withColumn("aim", F.sum("source_size").over(everything) * F.lit(float(budget)))
    )
    by_fill = everything.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_first())
    capped = F.coalesce(F.sum("cap").over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing))
    return (
        weighted.withColumn("level", (F.col("aim") - capped) / open_weight)
        .withColumn("level", F.max("level").over(everything))
        .select("source", "source_size", "tilt",
                F.greatest(F.lit(0.0), F.least("cap", F.col("level") * F.col("weight"))).alias("target"))
    )


def demand_time(share: Column, tilt: Column) -> Column:
    """The time at which a source has delivered ``share`` of its target.

    The schedule's intensity is ``1 + tilt * (2t - 1)``; its integral
    ``t + tilt * (t*t - t)`` is solved for ``t``.
    """
    b = 1 - tilt
    return 2 * share / F.greatest(b + F.sqrt(b * b + 4 * tilt * share), F.lit(1e-12))


def mix_sources(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                slices: int = SLICES, **targets) -> DataFrame:
    """Per document: its size, its source's size and target, the words taken, and its training position.

    ``position`` is that of the first pass, null if nothing is taken. A
    source's running total is built from slices of its documents, so a source
    with most of the rows is spread over ``slices`` groups.
    """
    checkpoint_root(docs.sparkSession)
    order = F.xxhash64(F.col(key), F.lit("mix"))
    sizes = docs.select(
        F.col(key).alias("doc_id"), F.col(source).alias("source"),
        F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        order.alias("draw"), F.xxhash64(F.col(text)).alias("text_hash"),
    ).withColumn("slice", F.floor((F.col("draw") / F.lit(2.0**64) + 0.5) * slices)).checkpoint()
    per_slice = sizes.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    before = F.sum("slice_size").over(
        Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1))
    plan = (
        per_slice.withColumn("before", F.coalesce(before, F.lit(0)))
        .join(source_targets(sizes, **targets).withColumnRenamed("source", "_source"),
              F.col("source").eqNullSafe(F.col("_source")))
        .select(F.col("source").alias("_source"), F.col("slice").alias("_slice"), "before", "source_size", "tilt", "target")
    )
    within = Window.partitionBy("source", "slice").orderBy("draw", F.col("doc_id").asc_nulls_first(), "size", "text_hash")
    offset = F.col("before") + F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    placed = sizes.join(
        plan, F.col("source").eqNullSafe(F.col("_source")) & (F.col("slice") == F.col("_slice"))
    ).withColumn("offset", offset)
    # Words of the whole target that fall on this document: full passes plus the rest of the last one.
    aim = F.round("target").cast("long")
    full = F.when(F.col("source_size") > 0, F.floor(aim / F.col("source_size"))).otherwise(0)
    rest = aim - full * F.col("source_size")
    taken = full * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("offset")))
    return placed.select(
        "doc_id", "text_hash", "source", "size", "source_size", "target", "offset", "tilt", taken.cast("long").alias("taken"),
        F.when(taken > 0, demand_time(F.least(F.lit(1.0), F.col("offset") / aim), F.col("tilt"))).alias("position"),
    )


def curriculum(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", **targets) -> DataFrame:
    """The mixed corpus in training order, with the columns of ``docs``.

    A document has a row for each pass that takes it; the row that reaches the
    target keeps only the words taken. Rows equal in id and text are merged
    and taken as often as they are together.
    """
    plan = mix_sources(docs, key, text, source, **targets).where("taken > 0")
    passes = plan.select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"),
        "size", "source_size", "target", "offset", "tilt", "taken",
        F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("taken") - 1) / F.col("size")))).alias("nth"),
    ).select(
        "_id", "_hash", F.col("size").alias("_size"),
        F.least("size", F.col("taken") - F.col("nth") * F.col("size")).alias("_words"),
        demand_time(F.least(F.lit(1.0), (F.col("nth") * F.col("source_size") + F.col("offset")) / F.col("target")),
                    F.col("tilt")).alias("_time"))
    bodies = docs.withColumn("_text_hash", F.xxhash64(text)).dropDuplicates([key, "_text_hash"])
    read = bodies.join(passes, F.col(key).eqNullSafe(F.col("_id")) & (F.col("_text_hash") == F.col("_hash")))
    # Each word brings the white space before it, so that a cut text keeps its lines.
    spaced = F.regexp_extract_all(text, F.lit(rf"[\x20\x09-\x0D]*+{WORD}"), F.lit(0))
    part = F.array_join(F.slice(spaced, F.lit(1), F.col("_words").cast("int")), "")
    return (
        read.withColumn(text, F.when(F.col("_words") < F.col("_size"), part).otherwise(F.col(text)))
        .repartitionByRange("_time", key).sortWithinPartitions("_time", key)
        .select(*docs.columns)
    )


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document the mix takes, and when in the run it is read first; in that order, unread ones last."""
    order = F.col("position").asc_nulls_last(), F.col("doc_id")
    return mix_sources(read_corpus(spark, root, "documents")).select(
        "doc_id", "source", "size", "source_size", "target", "taken", "position"
    ).repartitionByRange(*order).sortWithinPartitions(*order)
