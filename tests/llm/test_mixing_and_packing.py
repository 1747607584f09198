"""Mixing against its targets, packing as an exact round trip."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import article, frame, odd_texts
from wearcast.llm import mixing, packing


def mixed_corpus(spark):
    rng = random.Random(9)
    texts = odd_texts()[:4] + [article(rng, "en", rng.randint(1, 20)) for _ in range(300)]
    source = [None if i % 20 == 7 else "hot" if i % 3 else f"s{i % 7}" for i in range(len(texts))]
    return texts, source, frame(spark, texts, source=source)


def filled(sizes, budget=1.5, most=2.0):
    """Targets by repeated sharing: whoever is above its cap stops there."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target, left, open_ = {}, budget * sum(sizes.values()), set(names)
    while open_:
        share = left / sum(weight[s] for s in open_)
        over = [s for s in open_ if share * weight[s] > most * sizes[s]]
        if not over:
            return target | {s: share * weight[s] for s in open_}
        for s in over:
            target[s] = most * sizes[s]
            left -= target[s]
            open_.remove(s)
    return target


def test_taken_words_meet_the_targets(spark):
    texts, source, docs = mixed_corpus(spark)
    rows = mixing.mix_sources(docs, slices=8).collect()
    assert len(rows) == len(texts)
    sizes, taken = defaultdict(int), defaultdict(int)
    for row in rows:
        assert row.size == len((texts[row.doc_id] or "").encode().split())
        assert 0 <= row.taken <= 2 * row.size
        assert (row.position is None) == (row.taken == 0) and 0 <= (row.position or 0) <= 1
        sizes[source[row.doc_id]] += row.size
        taken[source[row.doc_id]] += row.taken
    want = filled(sizes)
    for row in rows:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(want[row.source])
    assert all(abs(taken[s] - want[s]) <= 1 for s in sizes)
    again = mixing.mix_sources(docs.repartition(5), slices=8).collect()
    assert sorted(r.doc_id for r in again) == sorted(r.doc_id for r in rows)
    assert {r.doc_id: r.taken for r in again} == {r.doc_id: r.taken for r in rows}


def test_corpus_holds_each_document_as_often_as_taken(spark):
    texts, source, docs = mixed_corpus(spark)
    plan = {r.doc_id: r.taken for r in mixing.mix_sources(docs).collect()}
    corpus = mixing.curriculum(docs)
    assert corpus.columns == docs.columns
    words = defaultdict(int)
    for row in corpus.collect():
        words[row.doc_id] += len(row.text.encode().split())
    assert words == {i: n for i, n in plan.items() if n}


def test_cut_documents_keep_their_lines(spark):
    text = "  one  two\n\n" + "\tthree four\n" * 50
    docs = frame(spark, [text, "word " * 30], source=["a", "b"])
    cut = [r.text for r in mixing.curriculum(docs, budget=0.5).collect() if r.doc_id == 0]
    assert cut and all(text.startswith(t) and len(t) < len(text) and "\n\n" in t for t in cut)


def test_documents_come_in_training_order(spark, workdir):
    mixed_corpus(spark)[2].write.parquet(f"{workdir}/documents.parquet")
    times = [r.position for r in mixing.mixed_documents(spark, workdir).collect()]
    assert None in times and times == sorted(times, key=lambda t: (t is None, t or 0))


def test_demand_is_the_integral_of_the_schedule(spark):
    for tilt in (-0.9, -0.5, 0.0, 0.5, 1.0):
        times = spark.range(0, 101).selectExpr("id / 100 as share").select(
            "share", mixing.demand_time(mixing.F.col("share"), mixing.F.lit(tilt)).alias("t")).collect()
        for row in times:
            assert row.t + tilt * (row.t**2 - row.t) == pytest.approx(row.share, abs=1e-9)


@pytest.fixture(scope="module")
def definition():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def check_packing(rows, texts, definition, window):
    tokenizer = Tokenizer.from_file(definition)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for row in rows:
        ids = np.frombuffer(row.ids, dtype="<u4")
        assert len(ids) == row.length > 0
        by_doc[row.doc_id].append((row.start, ids.tolist(), row.doc_tokens))
        by_sequence[row.sequence_id].append((row.offset, row.length))
    assert sorted(by_doc) == list(range(len(texts)))
    for i, text in enumerate(texts):
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        pieces = sorted(by_doc[i])
        assert [start for start, _, _ in pieces] == [sum(len(p[1]) for p in pieces[:k]) for k in range(len(pieces))]
        assert sum((p[1] for p in pieces), []) == want
        assert all(p[2] == len(want) for p in pieces)
    padding = 0
    for parts in by_sequence.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= window
        padding += 0 if at.bit_count() == 1 else window - at
    return padding, len(by_sequence)


def test_packing_is_an_exact_round_trip(spark, definition):
    rng = random.Random(21)
    texts = odd_texts() + [article(rng, rng.choice(["en", "de", "fr"]), rng.randint(1, 60)) for _ in range(400)]
    texts += ["don't stop... now, e\u0301lan\x1cX<|endoftext|>y <|ENDOFTEXT|> 3.14 \u00a0a\u2003b", "ΣΑΣ ΟΔΟΣ."]
    for block in (packing.BLOCK_TOKENS, 5000):
        rows = packing.pack_documents(frame(spark, texts), definition, window=256, block_tokens=block).collect()
        padding, sequences = check_packing(rows, texts, definition, 256)
        assert padding == 0 and sequences > 10
    assert packing.pack_documents(frame(spark, []), definition).count() == 0


def test_checksums_cover_the_ids(spark, definition):
    rows = packing.pack_documents(frame(spark, ["a small text"]), definition).selectExpr("ids", "crc32(ids) as crc").collect()
    assert all(zlib.crc32(r.ids) == r.crc for r in rows)


def test_repeat_counts_fill_windows_from_the_histogram():
    counts = [0] * 17
    counts[4], counts[12], counts[5], counts[6] = 10, 8, 9, 5
    before = list(counts)
    used = packing.repeat_counts(counts, 16, 2) + packing.repeat_counts(counts, 16, 3)
    assert all(sum(filling) == 16 and times > 0 for filling, times in used)
    for n in range(17):
        assert before[n] - counts[n] == sum(times * filling.count(n) for filling, times in used)
        assert counts[n] >= 0
    assert counts[12] == 0 and sum(counts) < sum(before) / 2
