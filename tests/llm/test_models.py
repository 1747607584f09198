"""Learned operators: held-out accuracy, and their parts against plain versions."""

import random

import numpy as np

from pyspark.sql import functions as F

from tests.llm.corpus import WORDS, article, frame, odd_texts
from wearcast.llm import language, quality_model


def longest_matches(text, sample):
    """Greedy parse of a text into longest phrases of the sample; unknown characters stand alone."""
    phrases = at = 0
    while at < len(text):
        n = 1
        while at + n < len(text) and text[at:at + n + 1] in sample:
            n += 1
        at, phrases = at + n, phrases + 1
    return phrases


def test_automaton_accepts_exactly_the_substrings():
    text = "abcbcabcccab"
    moves = language.suffix_automaton([ord(c) for c in text])

    def accepts(part):
        at = 0
        for c in part:
            at = moves[at].get(ord(c))
            if at is None:
                return False
        return True

    parts = {text[i:j] for i in range(len(text)) for j in range(i, len(text) + 1)}
    assert all(accepts(p) for p in parts)
    rng = random.Random(1)
    for _ in range(300):
        part = "".join(rng.choice("abc") for _ in range(rng.randint(1, 6)))
        assert accepts(part) == (part in text)


def test_phrase_counts_match_a_plain_parse():
    rng = random.Random(4)
    samples = {name: article(rng, name, 20).lower() for name in WORDS}
    parser = language.CrossParser(samples)
    texts = [article(rng, name, 1)[:language.BLOCK].lower() for name in WORDS]
    coded = lambda t: "".join(chr(65 + c) for c in parser.classes(t))
    for text, rates in zip(texts, parser.phrases(texts)):
        for name, rate in zip(parser.languages, rates):
            assert round(rate * len(text)) == longest_matches(coded(text), coded(samples[name]))


def test_languages_of_unseen_texts(spark):
    rng = random.Random(8)
    known = [(name, article(rng, name, 15)) for name in WORDS for _ in range(10)]
    parser = language.learn_languages(frame(spark, [t for _, t in known], lang=[n for n, _ in known]))
    odd = [None, "", "123 456", "  "]
    unseen = [(name, article(rng, name, n)) for name in WORDS for n in (1, 5, 300)]
    docs = frame(spark, odd + [t for _, t in unseen])
    rows = sorted(language.identify_languages(docs, parser).collect(), key=lambda r: r.doc_id)
    assert [r.lang_pred for r in rows] == ["und"] * 4 + [name for name, _ in unseen]
    assert all(0 <= r.lang_score <= 1 for r in rows)
    assert [r.lang_score for r in rows[:4]] == [0.0] * 4


def test_languages_are_learned_from_their_texts(spark):
    """However many of a language's documents are empty."""
    rng = random.Random(6)
    texts = [None, "", "12"] * 200 + [article(rng, "de") for _ in range(3)] + [article(rng, "en") for _ in range(3)]
    docs = frame(spark, texts, lang=["de"] * 603 + ["en"] * 3)
    parser = language.learn_languages(docs, documents=20)
    assert parser.languages == ["de", "en"]
    again = frame(spark, [article(rng, "de")]).withColumn("lang_pred", F.lit("x"))
    assert [r.lang_pred for r in language.identify_languages(again, parser).collect()] == ["de"]


def test_nothing_to_learn_and_nothing_to_read(spark):
    docs = frame(spark, odd_texts())
    parser = language.learn_languages(docs)
    assert parser is None
    assert {r.lang_pred for r in language.identify_languages(docs, parser).collect()} == {"und"}
    labels = spark.createDataFrame([], "doc_id long, quality int")
    model = quality_model.learn_quality(docs, labels)
    assert {r.quality_score for r in quality_model.score_quality(docs, model).collect()} == {0.5}
    assert quality_model.score_quality(frame(spark, []), model).count() == 0


def junk(rng):
    kind = rng.randrange(3)
    if kind == 0:
        return " ".join(w + "&&&" for w in article(rng).split())
    return article(rng).upper() if kind == 1 else " ".join(["again"] * rng.randint(20, 200))


def test_quality_of_held_out_texts(spark):
    rng = random.Random(6)
    texts = [article(rng, rng.choice(list(WORDS)), rng.randint(2, 30)) if i % 3 else junk(rng) for i in range(600)]
    docs = frame(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(0, 600, 2)], "doc_id long, quality int")
    model = quality_model.learn_quality(docs, labels)
    rows = quality_model.score_quality(docs, model).collect()
    right = [(r.quality_score >= 0.5) == (r.doc_id % 3 > 0) for r in rows if r.doc_id % 2]
    assert np.mean(right) > 0.97
    assert docs.columns == [c for c in rows[0].asDict() if c != "quality_score"]


def test_pairs_of_features_are_learned():
    rng = np.random.default_rng(0)
    x = rng.integers(0, 8, (4000, 3)).astype(float)
    y = ((x[:, 0] > 3) ^ (x[:, 1] > 3)).astype(float)
    model = quality_model.AdditiveModel(pairs=2).fit(x[:3000], y[:3000])
    assert (0, 1) in model.pair_tables
    assert np.mean((model.score(x[3000:]) > 0.5) == y[3000:]) > 0.95
