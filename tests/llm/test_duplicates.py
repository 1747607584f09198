"""Exact and near duplicates against brute force."""

import random
from collections import defaultdict
from hashlib import sha256

import xxhash

from tests.llm.corpus import article, frame, odd_texts
from wearcast.llm import exact_dedup, simhash
from wearcast.llm.components import connected_components


def corpus():
    rng = random.Random(3)
    base = [article(rng) for _ in range(20)]
    texts = odd_texts() + base + base[:5] + base[:2]
    for text in base[5:9]:
        changed = text.split(" ")
        changed[3] = "changed"
        texts.append(" ".join(changed))
    texts += [base[0] + " ", base[0].upper()]
    return texts


def test_exact_duplicates_keep_the_largest_id(spark):
    texts = corpus()
    rows = exact_dedup.exact_duplicates(frame(spark, texts)).collect()
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[text or ""].append(i)
    assert len(rows) == len(texts)
    for row in rows:
        group = groups[texts[row.doc_id] or ""]
        assert (row.keep_id, row.group_size, row.kept) == (max(group), len(group), row.doc_id == max(group))
        assert row.text_sha256 == sha256((texts[row.doc_id] or "").encode()).hexdigest()


def test_repeated_rows_and_missing_ids(spark):
    docs = frame(spark, ["same", "same", "same", "other", None], ids=[4, 4, 4, None, None])
    rows = exact_dedup.exact_duplicates(docs).collect()
    assert sorted((r.doc_id or -1, r.group_size, r.kept) for r in rows) == [
        (-1, 1, True), (-1, 1, True), (4, 3, False), (4, 3, False), (4, 3, True)]
    assert exact_dedup.without_duplicates(docs).count() == 3
    assert exact_dedup.without_duplicates(docs).columns == docs.columns


def test_chunks_put_together_give_the_text(spark):
    texts = [t for t in corpus() if t]
    rows = frame(spark, texts).selectExpr(
        "text", f"regexp_extract_all(text, r'{exact_dedup.CHUNK}', 0) as parts").collect()
    assert all("".join(r.parts) == r.text for r in rows)
    assert max(len(r.parts) for r in rows) > 20


def reference_print(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def smallest_reachable(prints, most):
    """Component of every document by comparing all pairs."""
    label = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            low = min(label[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= most)
            changed, label[i] = changed or low < label[i], min(low, label[i])
    return label


def test_near_duplicates_match_all_pairs(spark):
    texts = corpus()
    prints = [reference_print(t) for t in texts]
    want = smallest_reachable(prints, 3)
    rows = simhash.near_duplicates(frame(spark, texts)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.print % 2**64 == prints[row.doc_id]
        assert row.component_id == want[row.doc_id]
        assert row.kept == (row.doc_id == want[row.doc_id])


def random_prints(rng, n):
    """Centres with members a few bits away, so that chains of links arise."""
    out = set()
    while len(out) < n:
        at = rng.getrandbits(64)
        for _ in range(rng.randint(1, 12)):
            out.add(at)
            for _ in range(rng.randint(1, 3)):
                at ^= 1 << rng.randrange(64)
    return sorted(out)


def test_links_lose_no_component_even_with_small_blocks(spark):
    prints = random_prints(random.Random(5), 300)
    want = smallest_reachable(prints, 3)
    signed = [p - 2**64 if p >= 2**63 else p for p in prints]
    for block in (8192, 3):
        links = simhash.link_fingerprints(
            spark.createDataFrame([(p,) for p in signed], "print long"), 3, block).collect()
        label = {p: p for p in signed}

        def root(p):
            while label[p] != p:
                p = label[p]
            return p

        for a, b in links:
            assert ((a ^ b) % 2**64).bit_count() <= 3
            label[root(a)] = root(b)
        groups = defaultdict(set)
        for i, p in enumerate(signed):
            groups[root(p)].add(want[i])
        assert all(len(g) == 1 for g in groups.values())
        assert len(groups) == len(set(want))


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 140)] + [(200, 200)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 61)}, **{i: 100 for i in range(101, 140)}}


def test_empty_tables(spark):
    docs = frame(spark, [])
    assert exact_dedup.exact_duplicates(docs).count() == 0
    assert simhash.near_duplicates(docs).count() == 0


def test_chunks_move_once_to_be_stored(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        recipes = exact_dedup.chunk_recipes(exact_dedup.cut_chunks(frame(spark, corpus())).checkpoint())
        plan = recipes._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # Uses by address, stored chunks by address, and identifiers by document.
    assert plan.count("Exchange hashpartitioning") == 3
