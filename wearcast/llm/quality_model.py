"""Quality classifier: an additive model with pairwise interactions.

Each feature of a text is cut into bins. Boosting goes round the features in
turn; each step fits a shallow tree on one feature's bins to what the model
still gets wrong and adds its leaves to that feature's lookup table. The pairs
of features that explain most of the rest then get two-dimensional tables in
the same way. A score is the sum of the table entries that a text's bins pick,
through a logistic curve: a few vectorised additions per text, and every table
can be read and checked by eye.

Defined cases: a null or empty text has all features zero and is scored like
any other; repeated rows are scored one by one; without labelled rows every
score is 0.5; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.llm.texts import crc_remainder, in_small_batches, read_corpus

# At most so many labelled texts are learned, those with the smallest key hashes.
SAMPLE_ROWS = 20_000
THRESHOLD = 0.3

FEATURES = ("words", "word_length", "symbols", "capitals", "digits", "marks",
            "distinct_words", "distinct_lines", "line_words", "non_ascii")
SYMBOLS = b"#*$%&|<>@^~_=+\\{}[]"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
DIGITS = b"0123456789"
MARKS = b".,;:!?"
ASCII = bytes(range(128))


def measure(text: str | None) -> tuple[float, ...]:
    """The features of one text, in the order of ``FEATURES``."""
    raw = (text or "").encode()
    words = raw.split()
    if not words:
        return (0.0,) * len(FEATURES)
    lines = [line for line in raw.split(b"\n") if line.strip()]
    size = len(raw)
    share = lambda characters: 1 - len(raw.translate(None, characters)) / size
    return (
        np.log1p(len(words)), sum(map(len, words)) / len(words), share(SYMBOLS), share(CAPITALS), share(DIGITS),
        share(MARKS), len(set(words)) / len(words), len(set(lines)) / len(lines), np.log1p(len(words) / len(lines)),
        1 - share(ASCII),
    )


class AdditiveModel:
    """Lookup tables per feature and per pair of features."""

    def __init__(self, bins: int = 32, pair_bins: int = 8, pairs: int = 6, rounds: int = 120,
                 rate: float = 0.15, ridge: float = 5.0):
        self.bins, self.pair_bins, self.n_pairs, self.rounds = bins, pair_bins, pairs, rounds
        self.rate, self.ridge = rate, ridge
        self.intercept, self.tables, self.pair_tables = 0.0, [], {}
        self.edges: list[np.ndarray] = []
        self.pair_edges: list[np.ndarray] = []

    def _leaves(self, slope: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
        """A tree on ordered bins: each bin's value is the Newton step of its leaf."""
        total, mass = slope.sum(), weight.sum()
        if depth and len(slope) > 1:
            left, left_mass = np.cumsum(slope)[:-1], np.cumsum(weight)[:-1]
            gain = left**2 / (left_mass + self.ridge) + (total - left)**2 / (mass - left_mass + self.ridge)
            cut = int(gain.argmax()) + 1
            if gain[cut - 1] > total**2 / (mass + self.ridge) + 1e-9:
                return np.concatenate([self._leaves(slope[:cut], weight[:cut], depth - 1),
                                       self._leaves(slope[cut:], weight[cut:], depth - 1)])
        return np.full(len(slope), total / (mass + self.ridge))

    def _pair_leaves(self, slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """One cut of the first feature, then one of the second on either side."""
        rows = self._leaves(slope.sum(axis=1), weight.sum(axis=1), 1)
        upper = rows == rows[0]
        out = np.empty_like(slope)
        for side in (upper, ~upper):
            if side.any():
                out[side] = self._leaves(slope[side].sum(axis=0), weight[side].sum(axis=0), 1)
        return out

    def _coded(self, features: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
        return np.stack([np.searchsorted(e, column, side="right") for e, column in zip(edges, features.T)])

    def fit(self, features: np.ndarray, labels: np.ndarray) -> AdditiveModel:
        if not len(labels):
            return self
        cut = lambda n: [np.unique(np.quantile(column, np.linspace(0, 1, n + 1)[1:-1])) for column in features.T]
        self.edges, self.pair_edges = cut(self.bins), cut(self.pair_bins)
        coded, coarse = self._coded(features, self.edges), self._coded(features, self.pair_edges)
        mean = (labels.sum() + 0.5) / (len(labels) + 1)
        self.intercept = float(np.log(mean / (1 - mean)))
        self.tables = [np.zeros(len(e) + 1) for e in self.edges]
        total = np.full(len(labels), self.intercept)

        def rest() -> tuple[np.ndarray, np.ndarray]:
            chance = 1 / (1 + np.exp(-total))
            return labels - chance, chance * (1 - chance)

        for _ in range(self.rounds):
            for table, column in zip(self.tables, coded):
                slope, weight = rest()
                step = self.rate * self._leaves(np.bincount(column, slope, len(table)),
                                                np.bincount(column, weight, len(table)), 2)
                table += step
                total += step[column]

        width = self.pair_bins
        cells = {(i, j): coarse[i] * width + coarse[j] for i, j in combinations(range(len(coarse)), 2)}
        grid = lambda cell, values: np.bincount(cell, values, width * width).reshape(width, width)
        slope, weight = rest()
        gain = {pair: (grid(cell, slope)**2 / (grid(cell, weight) + self.ridge)).sum() for pair, cell in cells.items()}
        chosen = sorted(gain, key=lambda pair: (-gain[pair], pair))[:self.n_pairs]
        self.pair_tables = {pair: np.zeros((width, width)) for pair in chosen}
        for _ in range(self.rounds // 2):
            for pair, table in self.pair_tables.items():
                slope, weight = rest()
                step = self.rate * self._pair_leaves(grid(cells[pair], slope), grid(cells[pair], weight))
                table += step
                total += step.ravel()[cells[pair]]
        return self

    def score(self, features: np.ndarray) -> np.ndarray:
        total = np.full(len(features), self.intercept)
        if self.tables and len(features):
            for table, column in zip(self.tables, self._coded(features, self.edges)):
                total += table[column]
            coarse = self._coded(features, self.pair_edges)
            for (i, j), table in self.pair_tables.items():
                total += table[coarse[i], coarse[j]]
        return 1 / (1 + np.exp(-total))


def _matrix(texts: pd.Series) -> np.ndarray:
    return np.array([measure(t) for t in texts], dtype=float).reshape(-1, len(FEATURES))


def learn_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                  label: str = "quality", rows: int = SAMPLE_ROWS, **settings) -> AdditiveModel:
    """Fit on at most ``rows`` labelled texts; only their features and labels reach the driver."""
    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series(list(_matrix(texts)), dtype=object)

    known = (
        labels.where(F.col(label).isNotNull() & F.col(key).isNotNull())
        .select(F.col(key).alias("_key"), F.col(label).cast("double").alias("_label"), F.xxhash64(key).alias("_draw"))
        .orderBy("_draw", "_key", "_label").limit(rows)
    )
    # ``known`` has at most ``rows`` small rows, so the texts stay where they are.
    sample = docs.join(F.broadcast(known), docs[key] == F.col("_key")).select("_draw", "_label", features(text).alias("features"))
    found = sorted(sample.collect())
    return AdditiveModel(**settings).fit(
        np.array([r.features for r in found]).reshape(-1, len(FEATURES)), np.array([r._label for r in found]))


def score_quality(docs: DataFrame, model: AdditiveModel, text: str = "text") -> DataFrame:
    """``docs`` with a column ``quality_score`` between 0 and 1."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(_matrix(texts)))

    return in_small_batches(docs).withColumn("quality_score", score(text))


def documents_by_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, learned from four fifths of the labelled ones."""
    docs = read_corpus(spark, root, "documents").select("doc_id", "text")
    held_out = crc_remainder(F.col("doc_id"), 5) == 0
    model = learn_quality(docs, read_corpus(spark, root, "labels").where(~held_out))
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("quality_score").alias("score"),
        F.when(F.col("quality_score") >= THRESHOLD, 1).otherwise(0).alias("predicted"))
