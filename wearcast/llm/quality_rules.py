"""Quality rules: a table of thresholds compiled into one Spark projection.

A rule bounds one ratio of a text (length, symbol, stop-word or line ratios).
The measures are counted first, then all rules become columns of a single
projection without user functions; ``reasons`` names those that a text breaks.

Two base rules come before the table: a text with fewer than ``MIN_WORDS``
words, or with more than a fifth of its words in repeated five-word windows,
fails outright.

Defined cases: a null text counts as empty and fails the base; repeated rows
are judged one by one; the stop-word rule is silent where the text's language
is unknown or has no list; an empty table gives an empty result; columns other
than id, text and language are ignored.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.llm.texts import WORD, read_corpus, words

MIN_WORDS = 10
WINDOW = 5

# Frequent function words by language.
STOP_WORDS = {
    "en": "the of and to in is that with was for be have",
    "de": "der die das und ist den von mit ein eine nicht zu",
    "fr": "le la les de des et un une est que pour dans",
    "es": "el los las y en por con del una no se su",
    "it": "il di che la e non un per con della sono si",
    "pt": "o a de que e do da em um para com uma",
    "nl": "de het een van en in is dat op te zijn met",
    "pl": "i w na z nie się do to że jest jak o",
    "sv": "och i att en det som på är av för med den",
}


class Rule(NamedTuple):
    """A text passes if its ratio lies between ``low`` and ``high``; None leaves a side open.

    The rule is silent where the ratio's denominator is below ``least``: a
    share of a few words or lines says little.
    """

    name: str
    ratio: str
    low: float | None
    high: float | None
    least: int


RULES = (
    Rule("word_length", "word_chars / n_words", 2.0, 12.0, 10),
    Rule("symbols", "n_symbols / n_words", None, 0.1, 10),
    Rule("stop_words", "n_stop_words / n_listed_words", 0.02, None, 50),
    Rule("repeated_lines", "n_dup_lines / n_lines", None, 0.3, 6),
    Rule("shouting", "n_capital_words / n_words", None, 0.5, 10),
)


def repeated_words(hashes: Column) -> Column:
    """Words covered by windows that occur twice or more, from (hash, place) pairs in hash order."""
    same = lambda i, j: F.get(hashes, i)["hash"] == F.get(hashes, j)["hash"]
    repeated = F.filter(F.transform(hashes, lambda w, i: F.when(
        F.coalesce(same(i, i - 1), F.lit(False)) | F.coalesce(same(i, i + 1), F.lit(False)), w["place"])),
        lambda place: place.isNotNull())
    # Places in order: each adds the words up to the next one, a whole window at most.
    return F.aggregate(
        F.sort_array(repeated),
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(-WINDOW).alias("last")),
        lambda seen, place: F.struct(
            (seen["n"] + F.least(F.lit(WINDOW), place - seen["last"])).alias("n"), place.alias("last")),
        lambda seen: seen["n"])


def measure_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """Counts per text that the rules divide by each other.

    ``n_listed_words`` are the words of a text in a language with stop words:
    all or none. Without a column ``lang``, no text has any.
    """
    lists = [(F.lit(name), F.array(*[F.lit(x) for w in listed.split() for x in (w, w.capitalize())]))
             for name, listed in STOP_WORDS.items()]
    own = F.try_element_at(F.create_map(*[part for pair in lists for part in pair]), F.col(lang).cast("string")) \
        if lang in docs.columns else F.lit(None).cast("array<string>")
    body = docs.select(F.col(key).alias("doc_id"), own.alias("listed"),
                       F.coalesce(F.col(text), F.lit("")).alias("body"))
    split = body.select(
        "doc_id", "listed", "body", words(F.col("body")).alias("w"),
        F.filter(F.split("body", "\n"), lambda line: F.regexp_like(line, F.lit(WORD))).alias("lines"))
    hashed = split.withColumn("hashes", F.transform("w", lambda w: F.xxhash64(w)))
    windows = F.transform(
        F.sequence(F.lit(0), F.size("w") - WINDOW),
        lambda i: F.xxhash64(*[F.get("hashes", i + k) for k in range(WINDOW)]))
    counted = hashed.select(
        "doc_id",
        F.size("w").cast("long").alias("n_words"),
        F.when(F.col("listed").isNotNull(), F.size("w")).otherwise(0).cast("long").alias("n_listed_words"),
        F.length(F.array_join("w", "")).cast("long").alias("word_chars"),
        F.regexp_count("body", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.col("listed").isNotNull(), F.size(F.filter("w", lambda w: F.array_contains("listed", w))))
        .otherwise(0).cast("long").alias("n_stop_words"),
        F.regexp_count("body", F.lit(r"(?<![^\x20\x09-\x0D])\p{Lu}{2,}(?!\p{L})")).cast("long").alias("n_capital_words"),
        F.when(F.size("w") >= WINDOW, windows).otherwise(F.array().cast("array<bigint>")).alias("windows"))
    # Only texts with a repeated window need their windows sorted.
    paired = counted.withColumn("pairs", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))))
    return paired.select(
        *[c for c in counted.columns if c != "windows"],
        F.when(F.col("pairs").isNull(), F.lit(0).cast("long"))
        .otherwise(repeated_words(F.col("pairs"))).alias("n_repeat_words"))


def compile_rules(rules=RULES) -> Column:
    """All rules as one column: the names of those that a measured text breaks, in table order."""
    broken = []
    for rule in rules:
        top, bottom = (F.col(part.strip()) for part in rule.ratio.split("/"))
        outside = F.lit(False)
        if rule.low is not None:
            outside = outside | (top < rule.low * bottom)
        if rule.high is not None:
            outside = outside | (top > rule.high * bottom)
        broken.append(F.when((bottom >= rule.least) & outside, F.lit(rule.name)))
    return F.array_compact(F.array(*broken))


def apply_rules(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", rules=RULES) -> DataFrame:
    """Measures, base verdict, reasons and final verdict of every text."""
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (
        measure_texts(docs, key, text, lang)
        .withColumn("base_failed", failed)
        .withColumn("reasons", compile_rules(rules))
        .withColumn("kept", ~F.col("base_failed") & (F.size("reasons") == 0))
    )


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its counts and whether the quality rules keep it."""
    return apply_rules(read_corpus(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "reasons")
