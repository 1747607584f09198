"""Ranked lexical search: an inverted index in shards, searched with Block-Max MaxScore.

``build_index`` turns documents into compressed postings. Each task cuts its
documents into shards of bounded size; a shard has one list of postings per
term, in blocks that carry the highest term count and the shortest length
among their documents. The index is a plain table, so a search reads only the
lists of its own terms and one index serves many searches.

``search`` ranks all documents for each query. Within a shard, the lists are
taken by falling upper bound until what the others could add is no longer
enough to enter the best ``k``: only documents met so far can still enter.
For the other lists, a document whose block bound is too low is rejected
before the block is decompressed. The best ``k`` of the shards are merged.

Scores are integers, so that results don't depend on the order of the work.
A term is a run of ASCII letters, digits and any other characters beyond
ASCII; only A-Z are lower-cased.

Defined cases: a null text has no terms and is never found; a query without
terms, or whose terms no document holds, has no results; equal query rows
count once, and rows that share an id but not a text are one query of all
their terms; documents with a null id come last among equal scores, and
repeated documents are ranked one by one; an empty table gives an empty
result. Extra columns are ignored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wearcast.llm.texts import in_small_batches, read_corpus
from wearcast.session import checkpoint_root, scratch_folder

BEST = 20
BLOCK_POSTINGS = 128
# A shard ends with the batch of documents in which it reaches this many postings.
SHARD_POSTINGS = 600_000
# Queries are handed to the tasks in blocks of this many.
QUERY_BLOCK = 2000
# Stands for a null document id inside the index and sorts last.
NO_ID = (1 << 63) - 1

SEPARATORS = bytes.maketrans(
    bytes(b for b in range(128) if not chr(b).isalnum()), b" " * sum(not chr(b).isalnum() for b in range(128)))
INDEX_SCHEMA = ("shard long, term string, block int, postings long, occurrences long, last_doc long, "
                "most long, shortest long, data binary")


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order, as UTF-8."""
    return (text or "").encode().translate(SEPARATORS).lower().split()


def packed(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Values below 2**35 in 7-bit groups, lowest first, the last one unmarked; and the end of each value."""
    sizes = 1 + sum((values >= 1 << shift).astype(np.int64) for shift in (7, 14, 21, 28))
    ends = np.cumsum(sizes)
    out = np.empty(ends[-1] if len(ends) else 0, np.uint8)
    for i in range(5):
        longer = sizes > i
        marked = np.where(sizes[longer] > i + 1, 128, 0)
        out[(ends - sizes)[longer] + i] = (values[longer] >> (7 * i)) & 127 | marked
    return out, ends


def unpacked(data: bytes) -> np.ndarray:
    """The values that ``packed`` wrote."""
    groups = np.frombuffer(data, np.uint8).astype(np.int64)
    if not len(groups):
        return groups
    starts = np.r_[0, np.flatnonzero(groups < 128)[:-1] + 1]
    places = np.arange(len(groups)) - np.repeat(starts, np.diff(np.r_[starts, len(groups)]))
    return np.add.reduceat((groups & 127) << (7 * places), starts)


class ShardWriter:
    """Postings of the documents of one shard."""

    def __init__(self):
        self.ids, self.lengths, self.held = [], [], []
        self.terms, self.counts = [], []
        self.postings = 0

    def add(self, doc_id: int, text: str | None) -> None:
        found = Counter(terms(text))
        self.ids.append(doc_id)
        self.lengths.append(found.total())
        self.held.append(len(found))
        self.terms.append(found.keys())
        self.counts.append(found.values())
        self.postings += len(found)

    def batch(self, shard: int) -> pa.RecordBatch:
        """The shard's index rows. The row without a term holds its documents' ids and lengths."""
        ids, lengths = np.array(self.ids, np.int64), np.array(self.lengths, np.int64)
        order = np.argsort(ids, kind="stable")
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        term, names = pd.factorize(np.array([*chain.from_iterable(self.terms)], dtype=object))
        doc = np.repeat(rank, self.held)
        count = np.fromiter(chain.from_iterable(self.counts), np.int64, self.postings)
        by_term = np.lexsort((doc, term))
        term, doc, count = term[by_term], doc[by_term], count[by_term]
        starts = np.flatnonzero(np.r_[True, term[1:] != term[:-1]]) if len(term) else np.empty(0, np.int64)
        place = np.arange(len(term)) - np.repeat(starts, np.diff(np.r_[starts, len(term)]))
        first = np.flatnonzero(place % BLOCK_POSTINGS == 0)
        last = np.r_[first[1:], len(term)][:len(first)] - 1
        gaps = np.diff(doc, prepend=0)
        gaps[first] = doc[first]
        data, ends = packed(np.c_[gaps, count].ravel())
        offsets = np.r_[0, ends[2 * last + 1]].astype(np.int32) if len(first) else np.zeros(1, np.int32)
        payload = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
        own = np.c_[ids, lengths][order].tobytes()
        reduced = lambda f, x: f.reduceat(x, first) if len(first) else x[:0]
        columns = {
            "shard": np.full(len(first) + 1, shard),
            "block": np.r_[0, place[first] // BLOCK_POSTINGS].astype(np.int32),
            "postings": np.r_[np.count_nonzero(lengths), last - first + 1],
            "occurrences": np.r_[lengths.sum(), reduced(np.add, count)],
            "last_doc": np.r_[len(ids) - 1, doc[last]],
            "most": np.r_[0, reduced(np.maximum, count)],
            "shortest": np.r_[0, reduced(np.minimum, lengths[order][doc])],
        }
        arrays = {name: pa.array(x) for name, x in columns.items()}
        arrays["term"] = pa.array([None, *(names[t].decode() for t in term[first])], pa.string())
        arrays["data"] = pa.concat_arrays([pa.array([own], pa.binary()), payload])
        names = [c.split()[0] for c in INDEX_SCHEMA.split(", ")]
        return pa.RecordBatch.from_arrays([arrays[n] for n in names], names)


def build_index(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Index rows of all documents; write them to a table before searching them."""
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, writer = TaskContext.get().partitionId() << 32, ShardWriter()
        for batch in batches:
            for doc_id, content in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                writer.add(NO_ID if doc_id is None else doc_id, content)
            if writer.postings >= SHARD_POSTINGS:
                yield writer.batch(shard)
                shard, writer = shard + 1, ShardWriter()
        if writer.ids:
            yield writer.batch(shard)

    return in_small_batches(docs).select(F.col(key).cast("long"), text).mapInArrow(index, INDEX_SCHEMA)


class Shard:
    """One shard's lists for the terms of a block of queries."""

    def __init__(self, rows: pd.DataFrame, documents: int, occurrences: int):
        own = rows[rows["term"].isna()].iloc[0]
        self.ids, lengths = np.frombuffer(own["data"], np.int64).reshape(-1, 2).T
        self.scale = lambda n: 75 + 25 * n * documents // max(occurrences, 1)
        self.norms = self.scale(lengths)
        lists = rows[rows["term"].notna()].sort_values(["term", "block"])
        self.lists = {term: (blocks["last_doc"].to_numpy(), self.impact(
            blocks["most"].to_numpy(), self.scale(blocks["shortest"].to_numpy())), blocks["data"].tolist())
            for term, blocks in lists.groupby("term", sort=False)}
        self.read = {}

    @staticmethod
    def impact(count: np.ndarray, norm: np.ndarray) -> np.ndarray:
        """What a term adds for each unit of its weight; it rises with the count and falls with the length."""
        return 1_000_000_000 * count // (1000 * count + 12 * norm)

    def block(self, term: str, number: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and impacts of one block, decompressed once."""
        if (term, number) not in self.read:
            gaps, counts = unpacked(self.lists[term][2][number]).reshape(-1, 2).T
            docs = np.cumsum(gaps)
            self.read[term, number] = docs, self.impact(counts, self.norms[docs])
        return self.read[term, number]

    def best(self, query: list[tuple[str, int]], k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best documents for weighted terms, with their scores."""
        lists = [(int(self.lists[t][1].max()) * w, w, t) for t, w in query if w > 0 and t in self.lists]
        lists.sort(key=lambda x: (-x[0], x[2]))
        beyond = np.cumsum([0, *(x[0] for x in reversed(lists))])[::-1]
        scores, floor, at = np.zeros(len(self.ids), np.int64), 0, 0
        # Essential lists: any of their documents may enter.
        while at < len(lists) and (floor == 0 or beyond[at] >= floor):
            _, weight, term = lists[at]
            for number in range(len(self.lists[term][0])):
                docs, impacts = self.block(term, number)
                scores[docs] += weight * impacts
            at += 1
            floor = self._kth(scores, k)
        docs = np.flatnonzero(scores)
        docs = docs[scores[docs] + beyond[at] >= floor]
        for place in range(at, len(lists)):
            _, weight, term = lists[place]
            last_docs, bounds, _ = self.lists[term]
            number = np.searchsorted(last_docs, docs)
            bound = np.where(number < len(bounds), weight * bounds[np.minimum(number, len(bounds) - 1)], 0)
            stays = scores[docs] + bound + beyond[place + 1] >= floor
            docs, number = docs[stays], number[stays]
            for one in np.unique(number[number < len(bounds)]):
                held, impacts = self.block(term, one)
                wanted = docs[number == one]
                found = np.minimum(np.searchsorted(held, wanted), len(held) - 1)
                hit = held[found] == wanted
                scores[wanted[hit]] += weight * impacts[found[hit]]
            floor = max(floor, self._kth(scores[docs], k))
        docs = docs[scores[docs] >= max(floor, 1)]
        docs = docs[np.lexsort((docs, -scores[docs]))][:k]
        return self.ids[docs], scores[docs]

    @staticmethod
    def _kth(scores: np.ndarray, k: int) -> int:
        """The ``k``-th highest score so far; 0 if fewer documents have one."""
        return int(np.partition(scores, len(scores) - k)[len(scores) - k]) if len(scores) >= k else 0


def _weighted(index: DataFrame, queries: DataFrame, key: str, text: str, documents: int) -> DataFrame:
    """``item_id, query``: each query's distinct terms with their weights, repeats included."""
    @F.pandas_udf("array<string>")
    def split(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [x.decode() for x in terms(t)])

    wanted = (queries.select(F.col(key).alias("item_id"), F.col(text).alias("_text")).distinct()
              .select("item_id", F.explode(split("_text")).alias("term"))
              .groupBy("item_id", "term").agg(F.count(F.lit(1)).alias("times")))
    held = (index.where("term is not null").join(wanted.select("term").distinct(), "term", "left_semi")
            .groupBy("term").agg(F.sum("postings").alias("df")))
    weight = F.floor(1000 * F.log(F.lit(2.0 * documents + 2) / (2 * F.col("df") + 1)))
    return (wanted.join(held, "term").withColumn("weight", F.col("times") * weight)
            .groupBy("item_id").agg(F.sort_array(F.collect_list(F.struct("term", "weight"))).alias("query")))


def _best(found: DataFrame, k: int, *groups: str | Column) -> DataFrame:
    order = Window.partitionBy("item_id", *groups).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _ranked(queries: list, k: int, documents: int, occurrences: int):
    """Ranks the documents of one shard for each of ``queries``."""
    def ranked(rows: pd.DataFrame) -> pd.DataFrame:
        shard = Shard(rows, documents, occurrences)
        found = [(item, *shard.best(query, k)) for item, query in queries]
        ids = pd.Series(np.concatenate([docs for _, docs, _ in found]), dtype="Int64")
        return pd.DataFrame({
            "item_id": pd.Series([item for item, docs, _ in found for _ in docs], dtype=object),
            "doc_id": ids.mask(ids == NO_ID), "score": np.concatenate([scores for _, _, scores in found])})

    return ranked


def search(index: DataFrame, queries: DataFrame, key: str = "item_id", text: str = "text",
           k: int = BEST) -> DataFrame:
    """``item_id, rank, doc_id, score`` of the ``k`` best documents for each query."""
    checkpoint_root(index.sparkSession)
    documents, occurrences, shards = index.where("term is null").agg(
        F.coalesce(F.sum("postings"), F.lit(0)), F.coalesce(F.sum("occurrences"), F.lit(0)), F.count(F.lit(1))).first()
    weighted = _weighted(index, queries, key, text, documents).checkpoint()
    blocks = -(-weighted.count() // QUERY_BLOCK)
    item = weighted.schema["item_id"].dataType.simpleString()
    schema = f"item_id {item}, doc_id long, score long"
    numbered = weighted.withColumn("_block", F.pmod(F.xxhash64("item_id"), F.lit(max(blocks, 1))))
    results = []
    for number in range(blocks):
        block = [(i, [(t, w) for t, w in q]) for i, q, _ in numbered.where(F.col("_block") == number).collect()]

        sought = numbered.where(F.col("_block") == number).select(F.explode("query.term").alias("term")).distinct()
        # Every task gets the block's queries anyhow, so their terms are small enough to send to the index.
        lists = index.where("term is not null").join(F.broadcast(sought), "term", "left_semi").select(index.columns)
        # As many partitions as shards: a task's work does not grow with the index.
        by_shard = lists.unionByName(index.where("term is null")).repartition(max(shards, 1), "shard")
        results.append(by_shard.groupBy("shard").applyInPandas(
            _ranked(block, k, documents, occurrences), schema))
    if not results:
        return index.sparkSession.createDataFrame([], f"item_id {item}, rank int, doc_id long, score long")
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    # The best of many shards are merged in two steps, so that no task gets the results of all of them.
    merged = _best(_best(found.withColumn("_part", F.spark_partition_id() % 64), k, "_part"), k)
    return merged.select("item_id", "rank", "doc_id", "score")


def documents_for_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    folder = scratch_folder(spark, "lexical-index")
    build_index(read_corpus(spark, root, "documents")).write.parquet(folder)
    return search(spark.read.parquet(folder), read_corpus(spark, root, "benchmark"))
