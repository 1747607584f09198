"""Exact duplicates by content-defined chunk recipes.

Every text is cut where its own characters say so, so equal passages give
equal chunks wherever they stand. A chunk's identifier is a 64-bit address
plus a serial number that tells apart different chunks (by SHA-256 digest)
that happen to share an address. Documents are then compared by their ordered
lists of identifiers: after the first scan only these short lists move
between executors, never the texts.

Defined cases: a null text counts as empty, and all empty texts are equal.
Repeated rows (same id and text) count one by one; one of them is kept. A
group without any id keeps one row with a null id. An empty table gives an
empty result. Columns other than id and text are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.llm.texts import read_corpus, rows_that_stay
from wearcast.session import checkpoint_root

# A chunk ends after a vowel that follows a line or sentence break and a
# capital, but not before 128 characters and at 8192 at the latest.
CHUNK = r"(?s).{128,8189}?[.!?\n]\s?[A-ZÀ-Þ][aeiouäöüé]|.{1,8192}"


def cut_chunks(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: its key, the text's digest, and address and digest of each chunk in order."""
    rows = docs.select(F.col(key).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("body"))
    pieces = F.when(F.col("body") == "", F.array(F.lit(""))).otherwise(
        F.regexp_extract_all("body", F.lit(CHUNK), F.lit(0)))
    return rows.select(
        "doc_id",
        F.unhex(F.sha2("body", 256)).alias("text_digest"),
        F.transform(pieces, lambda c: F.struct(
            F.xxhash64(c).alias("address"), F.unhex(F.sha2(c, 256)).alias("digest"))).alias("chunks"),
    )


def chunk_recipes(chunked: DataFrame) -> DataFrame:
    """Replace chunks by verified identifiers: one ordered list per distinct document.

    ``copies`` counts the input rows that carry the same id and text.
    """
    uses = chunked.select("doc_id", "text_digest", F.posexplode("chunks").alias("place", "chunk")).select(
        "doc_id", "text_digest", "place", "chunk.address", "chunk.digest")
    # Grouped and joined by address alone, the stored chunks move between executors only once.
    store = uses.groupBy("address").agg(F.sort_array(F.collect_set("digest")).alias("digests"))
    return (
        uses.join(store, "address")
        .select("doc_id", "text_digest", "place", "address", F.array_position("digests", F.col("digest")).alias("serial"))
        .groupBy("doc_id", "text_digest")
        .agg(
            F.sort_array(F.collect_set(F.struct("place", "address", "serial"))).alias("recipe"),
            F.sum(F.when(F.col("place") == 0, 1).otherwise(0)).alias("copies"),
        )
    )


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: the id that stays for its text, the group's size, and whether it stays."""
    checkpoint_root(docs.sparkSession)
    chunked = cut_chunks(docs, key, text).checkpoint()
    recipes = chunk_recipes(chunked).checkpoint()
    groups = recipes.groupBy("recipe").agg(
        F.max("doc_id").alias("keep_id"), F.sum("copies").alias("group_size"))
    return (
        recipes.join(groups, "recipe")
        .select("doc_id", "keep_id", "group_size", F.lower(F.hex("text_digest")).alias("text_sha256"),
                F.size("recipe").alias("n_chunks"),
                F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))
        .select("doc_id", "keep_id", "group_size",
                (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"),
                "text_sha256", "n_chunks")
    )


def without_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    stay = exact_duplicates(docs, key, text).where("kept").select("doc_id", F.unhex("text_sha256"))
    return rows_that_stay(docs, stay, key, F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256)))


def duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Exact duplicates among all documents; the largest id of each group stays."""
    return exact_duplicates(read_corpus(spark, root, "documents"))
