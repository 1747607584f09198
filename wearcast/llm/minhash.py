"""Near duplicates by the similarity of their shingle sets, found along chosen paths of minwise tokens.

Documents are linked where the shingles they share are at least ``SIMILARITY``
per cent of the shingles that either has. Candidates come from trees that
branch documents by minwise tokens: under a random order of all shingles, two
sets have the same smallest one with a probability equal to their similarity.
Each tree sends a document to the node named by its smallest shingles under a
few such orders. Nodes with few documents are compared exhaustively; larger
ones branch again, each document into ``CHILDREN`` nodes, so that a similar
pair is not lost on the way down. What is still large after ``LEVELS`` levels
is compared in blocks, two by two. A pair at the limit meets in one of the
independent ``TREES`` with a probability above 0.999, in small nodes above 0.9999.

Comparisons use the full shingle sets and decide exactly. Documents with equal
sets are one member of a node, nodes with equal members are compared once, and
a comparison returns links that connect what is similar, not all pairs.

Defined cases: null and wordless texts have no shingles and are linked with
nothing, not even each other; a text with fewer words than a shingle is one
shingle; rows that share an id are one document with the links of each; a null
id never names a component that has another id; an empty table gives an empty
result. Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.llm.components import connected_components
from wearcast.llm.texts import in_small_batches, read_corpus
from wearcast.session import checkpoint_root

SHINGLE_WORDS = 5
SIMILARITY = 85
ORDERS = 96
TREES = 12
TOKENS = 3
CHILDREN = 2
LEVELS = 4
# A node is compared at once up to this many documents and shingles.
NODE_DOCUMENTS = 1024
NODE_SHINGLES = 1 << 20
SEED = 42
# Names of sets whose documents have no id lie above all ids.
WITHOUT_ID = 1 << 62


class _WordHashes(dict):
    """64-bit hashes of words, remembered up to a number of words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word, SEED)
        return value


_hashes = _WordHashes()


def shingles(text: str | None, width: int = SHINGLE_WORDS) -> np.ndarray:
    """The distinct shingles of a text as sorted 64-bit hashes; only A-Z are lower-cased."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashed = np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))
    width = min(width, len(words))
    joined = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        joined = joined * np.uint64(0x9E3779B97F4A7C15) + hashed[i:len(words) - width + 1 + i]
        joined ^= joined >> np.uint64(29)
    return np.unique(joined)


def signature(held: np.ndarray, orders: np.ndarray) -> np.ndarray:
    """The smallest shingle under each order, as 32 of its bits."""
    least = np.full(len(orders), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(held), 2048):
        np.minimum(least, (held[start:start + 2048, None] * orders).min(axis=0), out=least)
    return (least >> np.uint64(16)).astype(np.uint32).view(np.int32)


def signed_sets(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, text_hash, n_shingles, digest, signature`` of every document; equal sets have equal digests."""
    orders = np.random.default_rng(SEED).integers(1, 1 << 63, ORDERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(t, width) for t in batch.column(2).to_pylist()]
            minima = np.concatenate([signature(s, orders) for s in sets]) if sets else np.empty(0, np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(1), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxhash.xxh128_digest(s.tobytes()) for s in sets], pa.binary()),
                pa.ListArray.from_arrays(np.arange(0, len(minima) + 1, ORDERS, dtype=np.int32), minima),
            ], ["doc_id", "text_hash", "n_shingles", "digest", "signature"])

    return in_small_batches(docs).select(F.col(key).cast("long"), F.xxhash64(text), text).mapInArrow(
        signed, "doc_id long, text_hash long, n_shingles long, digest binary, signature array<int>")


def _branches(level: int, tree: int) -> list:
    """Names of the nodes that a document enters below ``node``, from tokens chosen for each branch."""
    chosen = np.random.default_rng([SEED, level, tree])
    picks = [chosen.choice(ORDERS, TOKENS, replace=False).tolist() for _ in range(CHILDREN if level else 1)]
    return [F.xxhash64("node", F.lit(tree), F.lit(branch), *[F.col("signature")[i] for i in pick])
            for branch, pick in enumerate(picks)]


def _nodes(sets: DataFrame) -> DataFrame:
    """``leaf, set_id``: the members of every group of sets that is to be compared."""
    roots = sets.withColumn("node", F.lit(0).cast("long"))
    entered = roots.select("set_id", "n_shingles", F.explode(F.array(
        *[name for tree in range(TREES) for name in _branches(0, tree)])).alias("node"))
    groups, members = [], []
    for level in range(1, LEVELS + 1):
        sized = entered.groupBy("node").agg(
            F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("size"),
            F.sum(F.xxhash64("set_id").cast("decimal(38,0)")).alias("members")).where("n > 1")
        sized = sized.withColumn("parts", F.when(F.col("n") == 2, 1).otherwise(F.ceil(F.greatest(
            F.col("n") / NODE_DOCUMENTS, F.col("size") / NODE_SHINGLES))).cast("int")).checkpoint()
        small = sized if level == LEVELS else sized.where("parts = 1")
        groups.append(small.select("node", "members", "parts"))
        members.append(entered.select("node", "set_id"))
        large = sized.where("parts > 1").select("node")
        if level == LEVELS or large.isEmpty():
            break
        entered = (
            entered.join(large, "node").join(sets.select("set_id", "signature"), "set_id")
            .select("set_id", "n_shingles", F.explode(F.array(*_branches(level, 0))).alias("node"))
            .checkpoint())
    once = _all(groups).groupBy("members").agg(F.min_by(F.struct("node", "parts"), "node").alias("group")).select("group.*")
    own = F.pmod(F.xxhash64("set_id"), F.col("parts")).cast("int")
    return (
        _all(members).join(once, "node").withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select(F.xxhash64("node", F.least("own", "other"), F.greatest("own", "other")).alias("leaf"), "set_id"))


def _all(frames: list[DataFrame]) -> DataFrame:
    united = frames[0]
    for frame in frames[1:]:
        united = united.unionByName(frame)
    return united


def similar(sets: list[np.ndarray], per_cent: int = SIMILARITY) -> list[tuple[int, int]]:
    """Links between places in ``sets`` that connect all pairs of at least this similarity."""
    sizes = np.array([len(s) for s in sets])
    held, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # A shingle of one set alone is in no intersection.
    shared = np.flatnonzero(times > 1)
    place = np.full(len(held), -1)
    place[shared] = np.arange(len(shared))
    column, row = place[column], np.repeat(np.arange(len(sets)), sizes)
    column, row = column[column >= 0], row[column >= 0]
    by_column = np.argsort(column, kind="stable")
    column, row = column[by_column], row[by_column]
    both = np.zeros((len(sets), len(sets)), np.float64)
    step = max(64, (1 << 22) // len(sets))
    for start in range(0, len(shared), step):
        low, high = np.searchsorted(column, [start, start + step])
        block = np.zeros((len(sets), step), np.float32)
        block[row[low:high], column[low:high] - start] = 1
        both += block @ block.T
    linked = 100 * both >= per_cent * (sizes[:, None] + sizes[None, :] - both)
    links, left = [], np.ones(len(sets), bool)
    for first in range(len(sets)):
        reached = [first] if left[first] else []
        left[first] = False
        while reached:
            at = reached.pop()
            found = np.flatnonzero(linked[at] & left)
            left[found] = False
            links.extend((at, int(other)) for other in found)
            reached.extend(found.tolist())
    return links


def _compared(per_cent: int):
    """Links within each leaf of rows sorted by leaf."""
    def of_leaves(rows: pd.DataFrame) -> pd.DataFrame:
        ids, links = rows["set_id"].to_numpy(), []
        sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
        leaf = rows["leaf"].to_numpy()
        starts = np.flatnonzero(np.r_[True, leaf[1:] != leaf[:-1]]) if len(leaf) else []
        for start, end in zip(starts, [*starts[1:], len(leaf)]):
            if end - start > 1:
                links.extend((ids[start + a], ids[start + b]) for a, b in similar(sets[start:end], per_cent))
        return pd.DataFrame(np.array(links, np.int64).reshape(-1, 2), columns=["a", "b"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = []
        for rows in batches:
            if not len(rows):
                continue
            last = rows["leaf"] == rows["leaf"].iloc[-1]
            if not last.all() or (kept and kept[-1]["leaf"].iloc[-1] != rows["leaf"].iloc[0]):
                yield of_leaves(pd.concat([*kept, rows[~last]], ignore_index=True))
                kept = []
            kept.append(rows[last])
        if kept:
            yield of_leaves(pd.concat(kept, ignore_index=True))

    return run


def similar_sets(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = SHINGLE_WORDS,
                 per_cent: int = SIMILARITY) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept``; the smallest id of each component is kept."""
    checkpoint_root(docs.sparkSession)
    signed = signed_sets(docs, key, text, width).checkpoint()
    sets = signed.where("n_shingles > 0").groupBy("digest").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("blank"), "doc_id", "text_hash")).alias("row"),
        F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature"),
    ).select(
        "digest", "row.doc_id", "row.text_hash", "n_shingles", "signature",
        F.coalesce("row.doc_id", F.lit(WITHOUT_ID) + F.shiftrightunsigned(F.xxhash64("digest"), 2)).alias("set_id"),
    ).checkpoint()
    leaves = _nodes(sets.select("set_id", "n_shingles", "signature")).checkpoint()

    @F.pandas_udf("binary")
    def held(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: shingles(t, width).tobytes())

    # Only documents that share a node with others have their shingles sent on.
    wanted = sets.join(leaves.select("set_id").distinct(), "set_id", "left_semi").select("set_id", "doc_id", "text_hash")
    texts = in_small_batches(docs).select(
        F.col(key).cast("long").alias("_id"), F.xxhash64(text).alias("_hash"), F.col(text).alias("_text"))
    full = (
        wanted.join(texts, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")))
        .repartition("set_id").dropDuplicates(["set_id", "text_hash"]).select("set_id", held("_text").alias("shingles")))
    links = (
        leaves.join(full, "set_id").repartition("leaf").sortWithinPartitions("leaf")
        .select("leaf", "set_id", "shingles").mapInPandas(_compared(per_cent), "a long, b long"))
    stars = connected_components(links)
    named = sets.join(stars, sets["set_id"] == stars["node"], "left").select(
        F.col("digest").alias("_digest"), F.coalesce("root", "set_id").alias("root"))
    component = F.when(F.col("n_shingles") == 0, F.col("doc_id")).when(F.col("root") < WITHOUT_ID, F.col("root"))
    return signed.join(named, F.col("digest") == F.col("_digest"), "left").select(
        "doc_id", "n_shingles", component.alias("component_id")
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Number of shingles and near-duplicate component of every document."""
    return similar_sets(read_corpus(spark, root, "documents"))
