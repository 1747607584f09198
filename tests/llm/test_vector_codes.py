"""Vector codes against a plain search of every codebook entry."""

import hashlib
import math
import random

import numpy as np
import pytest

from wearcast.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def plain_codes(rows, parts=4, entries=256, rounds=4):
    """Code and error of each vector, and the digest of the codebooks, by comparing with every entry."""
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    width = len(kept[0][1]) // parts
    points = [np.array([v[p * width:(p + 1) * width] for _, v in kept]) for p in range(parts)]
    first = sorted(range(len(kept)), key=lambda i: kept[i][0])[:entries]
    books = [p[first].copy() for p in points]

    def nearest(part):
        apart = ((points[part][:, None] - books[part][None]) ** 2).sum(axis=2)
        return apart.argmin(axis=1), apart.min(axis=1)

    for _ in range(rounds):
        for part in range(parts):
            found, _ = nearest(part)
            for entry in set(found.tolist()):
                members = points[part][found == entry]
                books[part][entry] = members.sum(axis=0) // len(members)
    ends = [nearest(p) for p in range(parts)]
    digest = hashlib.sha256(",".join(str(x) for b in books for x in b.ravel()).encode()).hexdigest()
    return {i: ("".join(f"{e[0][n]:02x}" for e in ends), int(sum(e[1][n] for e in ends)))
            for n, (i, _) in enumerate(kept)}, digest


def test_search_finds_the_nearest_entry_with_ties():
    rng = np.random.default_rng(0)
    entries, points = rng.integers(-4, 4, (90, 3)), rng.integers(-5, 5, (4000, 3))
    apart = ((points[:, None] - entries[None]) ** 2).sum(axis=2)
    found, distance = vector_codes.Codebook(entries).nearest(points)
    assert (found == apart.argmin(axis=1)).all() and (distance == apart.min(axis=1)).all()


def test_codes_equal_plain_search(spark):
    rng = random.Random(4)
    rows = [(i, [rng.gauss(i % 5, 0.3) for _ in range(8)], i % 3 or None, "x") for i in range(400)]
    rows += [(900, None, 1, "x"), (901, [None] * 8, 1, "x"), (902, [float("nan")] * 8, 1, "x"),
             (903, [float("inf")] + [0.0] * 7, 1, "x"), (904, [], 1, "x"), rows[17], rows[18]]
    rng.shuffle(rows)
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(5)
    books = vector_codes.codebooks(vectors, entries=20)
    found = vector_codes.encode(vectors, books).collect()
    expected, digest = plain_codes([(r[0], [np.float32(x) for x in r[1]] if r[1] and r[1][0] is not None else None)
                                    for r in rows], entries=20)
    assert {r.vec_id: (r.code, r.error) for r in found} == expected
    assert len(found) == 402 and vector_codes.digest(books) == digest


def test_no_usable_vectors_and_large_components(spark):
    vectors = spark.createDataFrame([(1, None, 1, "x")], SCHEMA)
    assert vector_codes.encode(vectors, vector_codes.codebooks(vectors)).collect() == []
    with pytest.raises(Exception, match="component"):
        vector_codes.codebooks(spark.createDataFrame([(1, [1e9] * 4, 1, "x")], SCHEMA))


def test_registered_result(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    rows = spark.read.parquet(f"{root}/embeddings.parquet").collect()
    expected, digest = plain_codes([(r.vec_id, [np.float32(x) for x in r.embedding] if r.embedding else None) for r in rows])
    by_label = {}
    for r in rows:
        if r.vec_id in expected:
            by_label[r.label] = by_label.get(r.label, 0) + expected[r.vec_id][1]
    labels = {r.vec_id: r.label for r in rows}
    found = vector_codes.coded_embeddings(spark, root).collect()
    assert {r.vec_id: tuple(r)[1:] for r in found} == {
        i: (*e, by_label[labels[i]], digest) for i, e in expected.items()}
