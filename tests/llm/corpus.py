"""Small made-up documents with the odd rows that real corpora hold."""

import random

from pyspark.sql import types as T

SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()), T.StructField("source", T.StringType()),
    T.StructField("n_chars", T.LongType()), T.StructField("body", T.StringType()),
    T.StructField("size", T.LongType()),
])

WORDS = {
    "en": "the of and to in house river garden morning walked bright under quiet stone water letter".split(),
    "de": "der die und ist ein haus fluss garten morgen ging unter stein wasser brief schön größe".split(),
    "fr": "le la les et est maison rivière jardin matin sous pierre lettre élève forêt très eau".split(),
}


def sentence(rng: random.Random, lang: str, n: int) -> str:
    return " ".join(rng.choice(WORDS[lang]) for _ in range(n)).capitalize() + "."


def article(rng: random.Random, lang: str = "en", sentences: int = 12) -> str:
    return "\n".join(sentence(rng, lang, rng.randint(5, 14)) for _ in range(sentences))


def frame(spark, texts, lang=None, source=None, ids=None):
    """Documents with two extra columns whose names operators also use inside."""
    rows = [
        (i if ids is None else ids[i], t, lang[i] if lang else None, source[i] if source else None,
         len(t) if t is not None else None, "other", 7)
        for i, t in enumerate(texts)
    ]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts() -> list:
    """Null, empty, blank, one-word, very long and repeated texts."""
    rng = random.Random(7)
    long = article(rng, "en", 3000)
    return [None, "", " \n\t ", "word", long, long, article(rng), "é" * 50, "  ", "a\x00b", None, ""]
