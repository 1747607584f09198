"""Near duplicates by SimHash fingerprints and multi-index hashing.

A text's fingerprint has a bit set where over half of its shingle hashes have
it set. Two fingerprints that differ in at most ``max_bits`` bits differ in at
most one bit within one of ``max_bits // 2 + 1`` segments. Each fingerprint is
therefore filed under its own segment values and under those one bit away;
fingerprints that meet under a value are compared in full.

Within one value the matching fingerprints are linked as a spanning forest,
not as all pairs, and equal fingerprints are one node, so groups of copies
cost as much as their distinct fingerprints. Values with more than ``BLOCK``
fingerprints are split into blocks that are compared two by two in tasks of
their own.

Defined cases: a null or wordless text has fingerprint zero and links like any
other; a text with fewer words than a shingle hashes its whole sequence; a null
id never names a component that has another id; repeated rows come back one by
one; an empty table gives an empty result. Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.llm.components import connected_components
from wearcast.llm.texts import in_small_batches, read_corpus, rows_that_stay
from wearcast.session import checkpoint_root

SHINGLE_WORDS = 3
MAX_BITS = 3
BLOCK = 8192
SEED = 42


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's lower-cased word shingles, as an unsigned 64-bit integer."""
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = list(accumulate(len(t) + 1 for t in tokens))
    starts = [0, *ends]
    width = min(shingle_words, len(tokens))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b - 1], SEED) for a, b in zip(starts, ends[width - 1:])),
        dtype="<u8", count=len(tokens) - width + 1)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, text_hash, print``: the fingerprint as a signed 64-bit integer."""
    @F.pandas_udf("long")
    def of_texts(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64).astype(np.int64))

    return in_small_batches(docs).select(
        F.col(key).alias("doc_id"), F.xxhash64(text).alias("text_hash"), of_texts(text).alias("print"))


def _segments(max_bits: int) -> list[tuple[int, int]]:
    """Lowest bit and width of each segment; ``max_bits`` differences leave one with at most one."""
    n = max_bits // 2 + 1
    cuts = [64 * i // n for i in range(n + 1)]
    return list(zip(cuts, np.diff(cuts).tolist()))


def _filed(prints: DataFrame, max_bits: int) -> DataFrame:
    """Each fingerprint under its segment values and, one zero bit set, under their neighbours.

    Of two values one bit apart, the one with the zero bit is filed under the
    other, so setting bits alone makes every such pair meet.
    """
    def entries(number: int, low: int, width: int) -> Column:
        value = F.shiftrightunsigned("print", low).bitwiseAND(F.lit((1 << width) - 1 if width < 64 else -1))
        bits = F.array(*[F.lit(1 << i if i < 63 else -(1 << 63)) for i in range(width)])
        ball = F.concat(F.array(value), F.transform(bits, lambda bit: value.bitwiseOR(bit)))
        return F.transform(F.array_distinct(ball), lambda v: F.struct(F.lit(number).alias("segment"), v.alias("value")))

    filed = [entries(i, low, width) for i, (low, width) in enumerate(_segments(max_bits))]
    return prints.select("print", F.inline(F.concat(*filed)))


def _forest(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect what lies within ``max_bits`` of each other, one per fingerprint reached."""
    links, left = [], prints
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = np.bitwise_count(left ^ at) <= max_bits
            reached.extend(found := left[near])
            links.extend((at, other) for other in found)
            left = left[~near]
    return links


def _compare(max_bits: int, block: int | None):
    """Compares the fingerprints of each key in batches sorted by key.

    Rows of keys with more than ``block`` fingerprints come back as ``a`` with
    their key instead of a link.
    """
    segments = _segments(max_bits)
    columns = ["a", "b"] if block is None else ["a", "b", "segment", "value"]

    def one_batch(rows: pd.DataFrame) -> pd.DataFrame:
        keys = rows[[c for c in rows.columns if c != "print"]].to_numpy()
        prints = rows["print"].to_numpy().astype(np.uint64)
        starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])
        sizes = np.diff(np.r_[starts, len(rows)])
        # A value under which no fingerprint is at home links nothing that another value doesn't.
        low = np.array([s[0] for s in segments], dtype=np.uint64)[keys[:, 0]]
        mask = np.array([(1 << s[1]) - 1 for s in segments], dtype=np.uint64)[keys[:, 0]]
        home = np.maximum.reduceat((prints >> low) & mask == keys[:, 1].astype(np.uint64), starts)
        links = []
        pair = starts[home & (sizes == 2)]
        pair = pair[np.bitwise_count(prints[pair] ^ prints[pair + 1]) <= max_bits]
        links.extend(zip(prints[pair], prints[pair + 1]))
        for start, size in zip(starts[home & (sizes > 2)], sizes[home & (sizes > 2)]):
            links.extend(_forest(prints[start:start + size], max_bits))
        made = np.array(links, dtype=np.uint64).reshape(-1, 2).astype(np.int64)
        return as_output(pd.DataFrame({"a": made[:, 0], "b": made[:, 1]}))

    def as_output(rows: pd.DataFrame) -> pd.DataFrame:
        return rows.rename(columns={"print": "a"}).reindex(columns=columns).astype("Int64")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept, hot = None, None
        for rows in batches:
            names = [c for c in rows.columns if c != "print"]
            if hot is not None:
                same = (rows[names] == hot).all(axis=1)
                yield as_output(rows[same])
                rows = rows[~same]
                if not len(rows):
                    continue
                hot = None
            rows = rows if kept is None else pd.concat([kept, rows], ignore_index=True)
            last = (rows[names] == rows[names].iloc[-1]).all(axis=1)
            kept = rows[last]
            if not last.all():
                yield one_batch(rows[~last])
            if block is not None and len(kept) > block:
                hot = kept[names].iloc[-1]
                yield as_output(kept)
                kept = None
        if kept is not None and len(kept):
            yield one_batch(kept)

    return run


def link_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS, block: int = BLOCK) -> DataFrame:
    """Edges ``a, b`` that connect all distinct fingerprints within ``max_bits`` of each other."""
    filed = _filed(prints, max_bits).repartition("segment", "value").sortWithinPartitions("segment", "value")
    compared = filed.select("segment", "value", "print").mapInPandas(
        _compare(max_bits, block), "a long, b long, segment int, value long").checkpoint()
    hot = compared.where("b is null")
    parts = hot.groupBy("segment", "value").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("a"), F.col("parts")).cast("int")
    met = (
        hot.join(parts, ["segment", "value"]).withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("segment", "value", F.least("own", "other").alias("left"), F.greatest("own", "other").alias("right"),
                F.col("a").alias("print"))
        .repartition("segment", "value", "left", "right")
        .sortWithinPartitions("segment", "value", "left", "right")
        .mapInPandas(_compare(max_bits, None), "a long, b long")
    )
    return compared.where("b is not null").select("a", "b").unionByName(met)


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, text_hash, print, component_id, kept``; one row of each component is kept."""
    checkpoint_root(docs.sparkSession)
    prints = fingerprints(docs, key, text, shingle_words).checkpoint()
    # The smallest id of a fingerprint; rows without one come last.
    first = F.min(F.struct(F.col("doc_id").isNull().alias("blank"), "doc_id", "text_hash")).alias("first")
    distinct = prints.groupBy("print").agg(first).checkpoint()
    stars = connected_components(link_fingerprints(distinct.select("print"), max_bits))
    rooted = distinct.join(stars, distinct["print"] == stars["node"], "left").select(
        "print", "first", F.coalesce("root", "print").alias("root"))
    roots = rooted.groupBy("root").agg(F.min("first").alias("first"))
    named = rooted.select("print", "root").join(roots, "root").select(F.col("print").alias("_print"), "first")
    return prints.join(named, F.col("print") == F.col("_print")).select(
        "doc_id", "text_hash", "print", F.col("first.doc_id").alias("component_id"),
        (F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_hash") == F.col("first.text_hash"))).alias("kept"))


def without_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", **settings) -> DataFrame:
    """One row of each component of ``docs``, with all its columns."""
    stay = near_duplicates(docs, key, text, **settings).where("kept").select("doc_id", "text_hash")
    return rows_that_stay(docs, stay, key, F.xxhash64(text))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return near_duplicates(read_corpus(spark, root, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
