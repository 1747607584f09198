"""Compact codes for embedding vectors: one codebook per part of the vector, searched along neighbour lists.

A vector is scaled to integers and cut into ``PARTS`` equal parts. Each part
is replaced by the number of the nearest entry in that part's codebook, so 256
entries make one byte a part. Codebooks start as the first vectors by id and
are moved to the mean of their parts for ``ROUNDS`` rounds.

The nearest entry is found by Orchard's search. Every codebook entry has a
list of all entries sorted by distance from it. A search walks the list of its
current entry; it jumps to the list of any entry that proves nearer, passes
over entries that it has visited, and stops at the first entry further than
twice the current distance, since by the triangle inequality nothing beyond can be
nearer. Results are exact, ties included.

Only codebooks and their sums reach the driver, whose size does not depend on
the number of vectors.

Defined cases: rows whose vector is null or holds null or non-finite
components are dropped, as are vectors of another length than that of the
smallest id; with fewer vectors than entries the codebook is that much
smaller; repeated rows come back one by one; a null id sorts last; an empty
table gives an empty result. Extra columns are ignored. Scaled components
must lie within ``LARGEST``; a vector beyond it ends the job with an error.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.llm.texts import read_corpus
from wearcast.session import checkpoint_root

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
# Squared distances of up to a thousand such components fit 64 bits.
LARGEST = 1 << 25
# Labels that are sent to every task instead of being joined by a shuffle.
FEW_LABELS = 100_000
SEARCHED_AT_ONCE = 8192


def scaled(vectors: pa.Array, length: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the usable vectors, and their components as integers."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    sizes = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    if length is None:
        length = int(sizes.max(initial=0))
    rows = np.flatnonzero((sizes == length) & (length > 0))
    flat = vectors.take(pa.array(rows)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    components = flat.reshape(len(rows), length) if len(rows) else np.empty((0, length))
    finite = np.isfinite(components).all(axis=1)
    whole = np.floor(components[finite] * SCALE)
    if len(whole) and np.abs(whole).max() > LARGEST:
        raise ValueError(f"a vector component lies beyond {LARGEST // SCALE}")
    return rows[finite], whole.astype(np.int64)


class Codebook:
    """Entries of one part with their neighbour lists."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        apart = ((entries[:, None, :] - entries[None, :, :]) ** 2).sum(axis=2)
        self.lists = np.argsort(apart, axis=1, kind="stable")
        self.apart = np.take_along_axis(apart, self.lists, axis=1)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest entry (the lower one of a tie) and the squared distance to it."""
        found = [self._search(points[i:i + SEARCHED_AT_ONCE]) for i in range(0, len(points), SEARCHED_AT_ONCE)]
        if not found:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])

    def _search(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        size = len(self.entries)
        current = np.zeros(len(points), np.int64)
        distance = ((points - self.entries[0]) ** 2).sum(axis=1)
        place = np.zeros(len(points), np.int64)
        visited = np.zeros((len(points), size), bool)
        visited[:, 0] = True
        searching = np.arange(len(points))
        while len(searching):
            at, step = current[searching], place[searching]
            going = (step < size) & (self.apart[at, np.minimum(step, size - 1)] <= 4 * distance[searching])
            searching, at, step = searching[going], at[going], step[going]
            entry = self.lists[at, step]
            place[searching] += 1
            new = ~visited[searching, entry]
            rows, entry = searching[new], entry[new]
            visited[rows, entry] = True
            apart = ((points[rows] - self.entries[entry]) ** 2).sum(axis=1)
            nearer = (apart < distance[rows]) | ((apart == distance[rows]) & (entry < current[rows]))
            rows = rows[nearer]
            current[rows], distance[rows], place[rows] = entry[nearer], apart[nearer], 0
        return current, distance


def _assigned(components: np.ndarray, books: list[Codebook]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Each part's points with their entries and squared distances."""
    for points, book in zip(np.split(components, len(books), axis=1), books):
        yield points, *book.nearest(points)


def _first_codebooks(vectors: DataFrame, key: str, vector: str, parts: int, entries: int) -> list[np.ndarray]:
    """The parts of the usable vectors with the smallest ids."""
    usable = vectors.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    first = usable.orderBy(F.col(key).asc_nulls_last(), F.col(vector)).select(vector)
    length = first.select(F.size(vector)).first()
    if length is None:
        return []
    if length[0] % parts:
        raise ValueError(f"vectors of {length[0]} components do not divide into {parts} equal parts")
    rows = first.where(F.size(vector) == length[0]).limit(entries).toArrow()
    return np.split(scaled(rows[vector], length[0])[1], parts, axis=1)


def _moved(vectors: DataFrame, vector: str, entries: list[np.ndarray]) -> list[np.ndarray]:
    """Each entry at the floored mean of the parts nearest to it; entries without any stay."""
    width = entries[0].shape[1]
    sums = [f"s{i}" for i in range(width)]

    def part_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = [Codebook(e) for e in entries]
        totals = np.zeros((len(books), len(entries[0]), width + 1), np.int64)
        for batch in batches:
            components = scaled(batch.column(0), width * len(books))[1]
            for part, (points, entry, _) in enumerate(_assigned(components, books)):
                np.add.at(totals[part], entry, np.c_[points, np.ones(len(points), np.int64)])
        part, entry = np.nonzero(totals[:, :, -1])
        columns = [part, entry, *totals[part, entry].T]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["part", "entry", *sums, "n"])

    schema = ", ".join(f"{c} long" for c in ["part", "entry", *sums, "n"])
    totals = vectors.select(vector).mapInArrow(part_sums, schema).groupBy("part", "entry").agg(
        *[F.sum(c).alias(c) for c in [*sums, "n"]])
    moved = [e.copy() for e in entries]
    for part, entry, *total, n in totals.collect():
        moved[part][entry] = [t // n for t in total]
    return moved


def codebooks(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", parts: int = PARTS,
              entries: int = ENTRIES, rounds: int = ROUNDS) -> list[np.ndarray]:
    """One array of integer entries per part; no arrays if no vector is usable."""
    books = _first_codebooks(vectors, key, vector, parts, entries)
    for _ in range(rounds if books else 0):
        books = _moved(vectors, vector, books)
    return books


def encode(vectors: DataFrame, books: list[np.ndarray], vector: str = "embedding") -> DataFrame:
    """The other columns of ``vectors`` with ``code`` (two hex digits a part) and ``error``, the squared distance."""
    others = [f for f in vectors.schema.fields if f.name not in (vector, "code", "error")]
    names = [f.name for f in others]

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searched = [Codebook(b) for b in books]
        for batch in batches:
            rows, components = scaled(batch.column(len(names)), sum(b.shape[1] for b in books))
            codes, error = np.empty((len(rows), len(books)), np.uint8), np.zeros(len(rows), np.int64)
            for part, (_, entry, apart) in enumerate(_assigned(components, searched)):
                codes[:, part] = entry
                error += apart
            kept = batch.take(pa.array(rows))
            text = [c.tobytes().hex() for c in codes]
            yield pa.RecordBatch.from_arrays(
                [*kept.columns[:len(names)], pa.array(text, pa.string()), pa.array(error)], [*names, "code", "error"])

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in others] + ["code string", "error long"])
    if not books:
        return vectors.select(*names, F.lit("").alias("code"), F.lit(0).cast("long").alias("error")).limit(0)
    return vectors.select(*names, vector).mapInArrow(coded, schema)


def digest(books: list[np.ndarray]) -> str:
    """SHA-256 of all entries' components in order, as decimal text joined by commas."""
    return hashlib.sha256(",".join(str(x) for b in books for x in b.ravel().tolist()).encode()).hexdigest()


def coded_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Code of every embedding, its error and the error summed over its label."""
    checkpoint_root(spark)
    vectors = read_corpus(spark, root, "embeddings").select("vec_id", "label", "embedding")
    books = codebooks(vectors)
    coded = encode(vectors, books).checkpoint()
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")).checkpoint()
    if by_label.count() <= FEW_LABELS:
        by_label = F.broadcast(by_label)
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest(books)).alias("codebooks_sha256"))
