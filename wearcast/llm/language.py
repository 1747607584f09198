"""Language identification by cross-parsing entropy.

For each language a suffix automaton is built from a bounded sample of
labelled text. A new text is parsed from left to right into the longest
phrases that occur in that sample; the language whose sample needs the fewest
phrases per character explains the text best.

Automata become dense transition tables in which a missing transition leads to
the state after starting a new phrase, with the lowest bit set to count it.
Texts are cut into blocks of ``BLOCK`` characters, each starting a phrase, and
all blocks of a batch take one step at a time in numpy, for all languages.

Defined cases: a null text or one without a letter is ``und`` with score 0; the
same holds for every text if nothing labelled is found. Equal phrase counts go
to the first language by code point. Repeated rows and empty tables need no
care; columns other than id, text and language are ignored.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wearcast.llm.texts import crc_remainder, in_small_batches, read_corpus

UNDETERMINED = "und"
BLOCK = 256
# Of each language, so many documents and characters are learned at most.
SAMPLE_DOCUMENTS = 100
SAMPLE_CHARACTERS = 20_000
# Characters with a class of their own; all others share SHARED classes.
FREQUENT, SHARED = 60, 16


def suffix_automaton(sequence) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring; state 0 is its start."""
    moves, link, length = [{}], [-1], [0]
    last = 0
    for symbol in sequence:
        state = len(moves)
        moves.append({})
        link.append(0)
        length.append(length[last] + 1)
        at = last
        while at != -1 and symbol not in moves[at]:
            moves[at][symbol] = state
            at = link[at]
        if at != -1:
            target = moves[at][symbol]
            if length[at] + 1 == length[target]:
                link[state] = target
            else:
                copy = len(moves)
                moves.append(dict(moves[target]))
                link.append(link[target])
                length.append(length[at] + 1)
                while at != -1 and moves[at].get(symbol) == target:
                    moves[at][symbol] = copy
                    at = link[at]
                link[target] = link[state] = copy
        last = state
    return moves


class CrossParser:
    """Phrase counts of texts against one sample text per language."""

    def __init__(self, samples: dict[str, str]):
        self.languages = sorted(samples)
        frequent = [c for c, _ in Counter("".join(s.lower() for s in samples.values())).most_common()
                    if c.isalpha()][:FREQUENT]
        # Class 0 pads blocks, 1 stands for everything between words.
        self.own = {ord(c): i + 2 for i, c in enumerate(sorted(frequent))}
        self.width = 2 + len(self.own) + SHARED
        # Per language: the number of states, and all transitions as state, class and next state.
        self.automata = []
        for name in self.languages:
            moves = suffix_automaton(self.classes(samples[name]).tolist())
            steps = np.array([(at, symbol, to) for at, out in enumerate(moves) for symbol, to in out.items()], dtype=np.int32)
            self.automata.append((len(moves), steps))
        self.table: np.ndarray | None = None

    def classes(self, text: str) -> np.ndarray:
        """Character classes of a text, in lower case."""
        if not hasattr(self, "by_code"):
            codes = np.arange(0x110000, dtype=np.int32)
            self.by_code = (2 + len(self.own) + codes % SHARED).astype(np.uint8)
            letters = np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)
            self.by_code[~letters] = 1
            for code, number in self.own.items():
                self.by_code[code] = number
        return self.by_code[np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype="<u4")]

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k not in ("by_code", "table")} | {"table": None}

    def build_table(self) -> None:
        """One row per state of all automata; an entry is twice the next row's position, plus 1 for a new phrase."""
        self.starts, first = [], 0
        whole = np.empty((sum(states + 1 for states, _ in self.automata), self.width), dtype=np.int32)
        for before, steps in self.automata:
            rows, symbols, targets = steps.T
            # One more row stands before a phrase: any character starts one, an unknown one leads back here.
            start = np.full(self.width, before, dtype=np.int32)
            start[symbols[rows == 0]] = targets[rows == 0]
            table = whole[first:first + before + 1]
            table[:] = 2 * (start + first) * self.width + 1
            table[rows, symbols] = 2 * (targets + first) * self.width
            # Padding goes nowhere and counts nothing.
            table[:, 0] = 2 * (np.arange(before + 1) + first) * self.width
            self.starts.append((before + first) * self.width)
            first += before + 1
        self.table = whole.ravel()

    def phrases(self, texts: list[str]) -> np.ndarray:
        """Phrases per character: a row per text, a column per language."""
        if self.table is None:
            self.build_table()
        coded = [self.classes(t) for t in texts]
        sizes = np.array([len(c) for c in coded])
        blocks = -(-sizes // BLOCK)
        first = np.cumsum(blocks) - blocks
        padded = np.zeros(int(blocks.sum()) * BLOCK, dtype=np.uint8)
        for start, codes in zip(first * BLOCK, coded):
            padded[start:start + len(codes)] = codes
        steps = np.ascontiguousarray(padded.reshape(-1, BLOCK).T)
        at = np.repeat(np.array(self.starts, dtype=np.int32)[:, None], steps.shape[1], axis=1)
        count = np.zeros(at.shape, dtype=np.int32)
        for symbols in steps:
            entry = self.table.take(at + symbols)
            count += entry & 1
            at = entry >> 1
        owner = np.repeat(np.arange(len(texts)), blocks)
        total = np.stack([np.bincount(owner, weights=c, minlength=len(texts)) for c in count], axis=1)
        return total / np.maximum(sizes, 1)[:, None]

    def predict(self, texts: list[str]) -> pd.DataFrame:
        """The best language and how far it is ahead of the second: 0 for a tie, towards 1 for no contest."""
        rates = self.phrases(texts)
        best = rates.argmin(axis=1)
        ranked = np.sort(rates, axis=1)
        ahead = 1 - ranked[:, 0] / np.maximum(ranked[:, 1], 1e-9) if rates.shape[1] > 1 else np.ones(len(texts))
        return pd.DataFrame({"lang": np.array(self.languages, dtype=object)[best], "score": ahead})


def learn_languages(labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
                    documents: int = SAMPLE_DOCUMENTS, characters: int = SAMPLE_CHARACTERS) -> CrossParser | None:
    """A parser from a bounded sample: of each language, the documents with a letter and the smallest key hashes.

    Only the sample's texts reach the driver, each cut to its language's share.
    """
    order = Window.partitionBy("lang").orderBy("draw", "key")
    chosen = (
        labelled.where(F.col(lang).isNotNull() & F.col(key).isNotNull() & F.regexp_like(text, F.lit(r"\p{L}")))
        .select(F.col(lang).alias("lang"), F.col(key).alias("key"), F.xxhash64(key).alias("draw"))
        .withColumn("place", F.row_number().over(order)).where(F.col("place") <= documents)
        .select("key").collect()
    )
    if not chosen:
        return None
    share = characters // documents * 4
    rows = labelled.where(F.col(key).isin([r.key for r in chosen]) & F.regexp_like(text, F.lit(r"\p{L}"))).select(
        F.col(lang).alias("lang"), F.xxhash64(key).alias("draw"), F.substring(text, 1, share).alias("part"))
    samples: dict[str, str] = {}
    for row in sorted(rows.where("lang is not null").collect(), key=lambda r: (r.lang, r.draw, r.part)):
        samples[row.lang] = (samples.get(row.lang, "") + " " + row.part)[:characters]
    return CrossParser(samples) if samples else None


def identify_languages(docs: DataFrame, parser: CrossParser | None, text: str = "text") -> DataFrame:
    """``docs`` with the columns ``lang_pred`` and ``lang_score``, which replace any of these names."""
    docs = docs.drop("lang_pred", "lang_score")
    if parser is None:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "lang_score": F.lit(0.0)})
    shared = docs.sparkSession.sparkContext.broadcast(parser)

    @F.pandas_udf("lang string, score double")
    def parse(texts: pd.Series) -> pd.DataFrame:
        some = [shared.value.predict(texts.iloc[i:i + 1000].tolist()) for i in range(0, len(texts), 1000)]
        return pd.concat(some, ignore_index=True) if some else pd.DataFrame({"lang": [], "score": []})

    has_letter = F.coalesce(F.regexp_like(text, F.lit(r"\p{L}")), F.lit(False))
    found = in_small_batches(docs).withColumn("_found", parse(F.when(has_letter, F.col(text)).otherwise("")))
    return found.select(
        *docs.columns,
        F.when(has_letter, F.col("_found.lang")).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(has_letter, F.col("_found.score")).otherwise(0.0).alias("lang_score"))


def documents_by_language(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_corpus(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = crc_remainder(F.col("doc_id"), 4) == 2
    parser = learn_languages(docs.where(~held_out))
    return identify_languages(docs.drop("lang"), parser).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
