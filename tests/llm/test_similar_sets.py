"""Near duplicates by shingle sets against a comparison of all pairs."""

import random

import pytest

from tests.llm.corpus import article, frame, odd_texts
from wearcast.llm import minhash


def plain_components(ids, texts, width=5, per_cent=85):
    """Shingle count and smallest reachable id of each document, from all pairs."""
    def held(text):
        words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
        n = min(width, len(words))
        return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if words else set()

    sets = [held(t) for t in texts]
    least = list(ids)
    links = [(i, j) for i in range(len(sets)) for j in range(i)
             if sets[i] and 100 * len(sets[i] & sets[j]) >= per_cent * len(sets[i] | sets[j])]
    changed = True
    while changed:
        changed = False
        for i, j in links:
            if least[i] != least[j]:
                least[i] = least[j] = min(least[i], least[j])
                changed = True
    return {d: (len(s), c, d == c) for d, s, c in zip(ids, sets, least)}


def changed_copy(rng, text, words):
    out = text.split(" ")
    for _ in range(words):
        out[rng.randrange(len(out))] = f"changed{rng.randrange(1000)}"
    return " ".join(out)


@pytest.mark.parametrize("node", [1024, 3])
def test_components_equal_those_of_all_pairs(spark, monkeypatch, node):
    """Also where nodes are so small that they branch to the last level and are compared in blocks."""
    monkeypatch.setattr(minhash, "NODE_DOCUMENTS", node)
    rng = random.Random(3)
    texts = odd_texts() + ["Only four words here", "only FOUR words here", "only four words Here also"]
    for base in (article(rng), article(rng, "de", 30), article(rng, "fr", 5)):
        texts += [base, base] + [changed_copy(rng, base, n) for n in (1, 1, 2, 2, 3, 4, 6, 9)]
    rng.shuffle(texts)
    ids = rng.sample(range(1000), len(texts))
    found = minhash.similar_sets(frame(spark, texts, ids=ids)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == plain_components(ids, texts)
    assert len(found) == len(texts)


def test_null_ids_link_but_name_nothing(spark):
    rng = random.Random(5)
    text = article(rng, "en", 20)
    near = changed_copy(rng, text, 1)
    found = minhash.similar_sets(frame(spark, [text, near, near, article(rng)], ids=[None, 7, 7, None])).collect()
    assert sorted((r.doc_id or -1, r.component_id or -1, r.kept) for r in found) == [
        (-1, -1, True), (-1, 7, False), (7, 7, True), (7, 7, True)]


def test_empty_table(spark):
    assert minhash.similar_sets(frame(spark, ["a"]).limit(0)).collect() == []


def test_links_connect_what_is_similar():
    rng = random.Random(9)
    text = article(rng, "en", 40)
    sets = [minhash.shingles(changed_copy(rng, text, n % 7)) for n in range(60)]
    links = minhash.similar(sets)
    assert len(links) < len(sets)
    assert all(len(set(sets[a]) & set(sets[b])) * 100 >= 85 * len(set(sets[a]) | set(sets[b])) for a, b in links)


def test_registered_result(spark, data_dir):
    """On whole documents, the result is that of a comparison of all pairs."""
    rows = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text").collect()
    expected = plain_components([r.doc_id for r in rows], [r.text for r in rows])
    found = minhash.similar_documents(spark, f"{data_dir}/sf0.001").collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == expected
