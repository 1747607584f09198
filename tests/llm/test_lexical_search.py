"""Ranked search against scores computed for every document."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import article, frame, odd_texts
from wearcast.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def plain_ranking(docs, items, k=20):
    counts = [(doc, Counter(plain_terms(text))) for doc, text in docs]
    n = sum(bool(c) for _, c in counts)
    length = sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    ranking = []
    for item, text in items:
        scores = []
        for doc, held in counts:
            m = 75 + 25 * held.total() * n // max(length, 1)
            score = sum(times * math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
                        * (1_000_000_000 * held[t] // (1000 * held[t] + 12 * m))
                        for t, times in Counter(plain_terms(text)).items() if t in held)
            if score > 0:
                scores.append((-score, doc))
        ranking += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(ranking)


@pytest.mark.parametrize("shard, block", [(600_000, 128), (300, 4)])
def test_ranking_equals_full_scores(spark, workdir, monkeypatch, shard, block):
    """Also with small shards and blocks, where most of the index is rejected unread."""
    monkeypatch.setattr(lexical_search, "SHARD_POSTINGS", shard)
    monkeypatch.setattr(lexical_search, "BLOCK_POSTINGS", block)
    rng = random.Random(1)
    texts = odd_texts() + [article(rng, rng.choice(["en", "de", "fr"]), rng.randint(1, 20)) for _ in range(150)]
    texts += [texts[-1]] * 30 + ["rare-term of_the.house", "ÉLÈVE élève"]
    docs = frame(spark, texts).repartition(3)
    items = [(1, "The river, the HOUSE and a rare term"), (2, "élève forêt stein"), (3, None), (4, "?!"),
             (5, "absent"), (6, texts[20]), (7, texts[-3])]
    lexical_search.build_index(docs).write.parquet(f"{workdir}/index")
    queries = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    found = lexical_search.search(spark.read.parquet(f"{workdir}/index"), queries).collect()
    assert sorted(map(tuple, found)) == plain_ranking(enumerate(texts), items)


def test_queries_in_several_blocks(spark, workdir, monkeypatch):
    monkeypatch.setattr(lexical_search, "QUERY_BLOCK", 2)
    rng = random.Random(2)
    texts = [article(rng) for _ in range(20)]
    items = [(i, texts[i]) for i in range(7)]
    lexical_search.build_index(frame(spark, texts)).write.parquet(f"{workdir}/index")
    found = lexical_search.search(
        spark.read.parquet(f"{workdir}/index"), spark.createDataFrame(items, "item_id long, text string"), k=3).collect()
    assert sorted(map(tuple, found)) == plain_ranking(enumerate(texts), items, 3)


def test_null_ids_and_empty_tables(spark, workdir):
    docs = frame(spark, ["one house", "one house", "other"], ids=[None, 4, 5])
    queries = spark.createDataFrame([(1, "house")], "item_id long, text string")
    lexical_search.build_index(docs).write.parquet(f"{workdir}/index")
    found = lexical_search.search(spark.read.parquet(f"{workdir}/index"), queries).orderBy("rank").collect()
    assert [r.doc_id for r in found] == [4, None]
    lexical_search.build_index(docs.limit(0)).write.parquet(f"{workdir}/none")
    assert lexical_search.search(spark.read.parquet(f"{workdir}/none"), queries).collect() == []
    assert lexical_search.search(spark.read.parquet(f"{workdir}/index"), queries.limit(0)).collect() == []


def test_packed_numbers_come_back():
    values = np.array([0, 1, 127, 128, 16383, 16384, 1 << 21, (1 << 35) - 1, 5])
    data, ends = lexical_search.packed(values)
    assert lexical_search.unpacked(data.tobytes()).tolist() == values.tolist()
    assert ends[-1] == len(data)


def test_registered_result(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()
    items = spark.read.parquet(f"{root}/benchmark.parquet").select("item_id", "text").collect()
    found = lexical_search.documents_for_benchmark_items(spark, root)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == plain_ranking(docs, items)
