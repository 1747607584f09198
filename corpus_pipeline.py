"""Prepare a document corpus for training: identify, deduplicate, mix and pack.

``STAGES`` lists the steps in order. Each takes the documents that its
predecessor kept and returns documents with the same columns; the last returns
the packed sequences. :func:`run` writes every step's result to the shared
working folder and reads it back, so a lost executor costs one step at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.llm import exact_dedup, language, mixing, packing, simhash
from wearcast.llm.texts import in_written_order, read_corpus
from wearcast.session import scratch_folder


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language; fill in missing language labels.

    Without any labelled text to learn from, all documents with a letter stay as they are.
    """
    parser = language.learn_languages(docs)
    if parser is None:
        return docs.where(F.regexp_like("text", F.lit(r"\p{L}")))
    found = language.identify_languages(docs, parser)
    return found.where(F.col("lang_pred") != language.UNDETERMINED).withColumn(
        "lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the largest id of each distinct text."""
    return exact_dedup.without_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.without_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and cut documents so that sources meet their weights, in training order."""
    return mixing.curriculum(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of one window length, numbered in training order from block to block.

    ``docs`` must be read from the folder that the mixed corpus was written to.
    """
    return packing.pack_documents(in_written_order(docs), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents below ``sf_dir``."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        folder = scratch_folder(spark, name)
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
