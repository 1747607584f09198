"""The corpus pipeline, stage by stage and as a whole, on odd made-up documents."""

import glob
import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpus import WORDS, article, frame, odd_texts
from wearcast.llm import mixing


def corpus(spark):
    rng = random.Random(31)
    names = list(WORDS)
    articles = [article(rng, names[i % 3], 12) for i in range(60)]
    near = [t + "\nOne line more." for t in (article(rng, "en", 200),) for _ in range(1)]
    near.append(near[0].replace("One", "A"))
    texts = odd_texts() + articles + articles[:10] + near
    lang = [None if i % 5 == 0 else "en" if i < 12 else names[(i - 12) % 3] for i in range(len(texts))]
    return texts, frame(spark, texts, lang=lang, source=[f"s{i % 4}" if i % 9 else None for i in range(len(texts))])


def test_stages_keep_clean_documents_once(spark, workdir):
    texts, docs = corpus(spark)
    steps = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, workdir).write.parquet(f"{workdir}/{name}")
        steps[name] = spark.read.parquet(f"{workdir}/{name}")
        if name != "packing":
            assert steps[name].columns == docs.columns
        docs = steps[name]
    spoken = [r.doc_id for r in steps["language_id"].collect()]
    assert sorted(spoken) == [i for i, t in enumerate(texts) if t and any(c.isalpha() for c in t)]
    last = {}
    for i in sorted(spoken):
        last[texts[i]] = i
    assert sorted(r.doc_id for r in steps["exact_dedup"].collect()) == sorted(last.values())
    near = Counter(r.doc_id for r in steps["near_dedup"].collect())
    assert set(near) <= set(last.values()) and max(near.values()) == 1
    assert len(near) == len(last) - 1
    assert {r.doc_id for r in steps["packing"].select("doc_id").collect()} == {
        r.doc_id for r in steps["source_mixing"].select("doc_id").collect()}


def test_documents_without_any_label_stay(spark, workdir):
    texts, _ = corpus(spark)
    docs = frame(spark, texts)
    kept = corpus_pipeline.keep_known_languages(spark, docs, workdir)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [i for i, t in enumerate(texts) if t and any(c.isalpha() for c in t)]


def test_sequences_follow_the_training_order(spark, workdir):
    rng = random.Random(5)
    texts = [article(rng, "en", rng.choice([1, 5, 40])) for _ in range(300)]
    docs = frame(spark, texts, source=[f"s{i % 3}" for i in range(len(texts))])
    position = {r.doc_id: r.position for r in mixing.mix_sources(docs).collect()}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        corpus_pipeline.mix(spark, docs, workdir).write.parquet(f"{workdir}/mixed")
        rows = corpus_pipeline.pack(spark, spark.read.parquet(f"{workdir}/mixed"), workdir).where("start = 0").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    files = sorted(glob.glob(f"{workdir}/mixed/part-*"))
    written = [i for file in files for i in pq.ParquetFile(file).read(["doc_id"])["doc_id"].to_pylist()]
    times = [position[i] for i in dict.fromkeys(written)]
    assert len(files) > 4 and all(b > a - 0.001 for a, b in zip(times, times[1:]))
    # Each task packs its documents as one block here.
    blocks = defaultdict(Counter)
    for row in rows:
        blocks[row.sequence_id >> 32][row.doc_id] += 1
    assert len(blocks) > 4
    for _, block in sorted(blocks.items()):
        assert block == Counter(written[:block.total()])
        written = written[block.total():]
    assert not written


def test_run_on_an_empty_table(spark, workdir):
    frame(spark, []).write.parquet(f"{workdir}/documents.parquet")
    assert corpus_pipeline.run(spark, workdir).count() == 0
