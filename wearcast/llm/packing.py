"""Pack tokenised documents into training sequences of one window length.

A document is its token ids followed by an end id. What is longer than the
window is cut into whole windows; the rests are combined. For a block of
documents, the rests' lengths form a histogram. Pairs and triples of lengths
that fill a window exactly are enumerated, and non-negative least squares finds
how often to repeat each so that together they use up the histogram. Rounded,
and held to what is there, they fill windows without any cut. The residuals are
packed greedily: the longest piece that fits goes next, and where none fits, a
piece is cut to fill the window.

Blocks are packed where their rows lie, so nothing is shuffled and a task
holds one block at a time; an unfilled window goes on into the next block. At
the end of a partition the tokens left over are laid out in sequences whose
lengths are powers of two, which need no padding.

Defined cases: a null or empty text is its end id alone; null ids and repeated
rows are packed as documents of their own; an empty table gives an empty
result; columns other than id and text are ignored.
"""

from __future__ import annotations

import json
import os
import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from wearcast.llm.texts import in_small_batches, read_corpus

WINDOW = 2048
END_ID = 1
BLOCK_TOKENS = 1 << 22
CACHED_WORDS = 300_000
# Sequences handed back to Spark at once.
SEQUENCES_A_BATCH = 256


# Lower-case words of the Latin scripts, which every normal form leaves as they are, and a mark behind them.
PLAIN_WORD = re.compile("([a-zß-öø-ɏ]+)([.,;:!?]?)")


def letter_merges(definition: dict) -> tuple[tiktoken.Encoding, list[int]]:
    """The tokenizer's merges as byte ranks, and the token id of each rank.

    Words end in the byte 255, which no UTF-8 text holds, in place of the
    vocabulary's end-of-word mark. The vocabulary spells bytes as characters:
    printable ones as themselves, the others from code point 256 on.
    """
    model, suffix = definition["model"], definition["model"]["end_of_word_suffix"]
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}

    def spelled(token: str) -> bytes:
        ends = token != suffix and token.endswith(suffix)
        return bytes(byte_of[c] for c in (token[:-len(suffix)] if ends else token)) + (b"\xff" if ends else b"")

    vocabulary = model["vocab"]
    merged = [pair.replace(" ", "") if isinstance(pair, str) else "".join(pair) for pair in model["merges"]]
    last = [c + suffix for c in byte_of if c + suffix in vocabulary]
    ids = {bytes([b]): vocabulary.get(c, 0) for c, b in sorted(byte_of.items(), key=lambda item: item[1])}
    for token in (*last, *merged):
        ids.setdefault(spelled(token), vocabulary[token])
    ranks = {token: rank for rank, token in enumerate(ids)}
    return tiktoken.Encoding("words", pat_str=r"\S+", mergeable_ranks=ranks, special_tokens={}), list(ids.values())


class WordEncoder(dict):
    """Token ids by word, as little-endian 32-bit integers; each word is encoded when first met.

    The tokenizer must lower-case, and treat words between ASCII white space
    and marks behind letters on their own. Plain words go through its merges
    alone, which is several times as fast; all others through the tokenizer.
    Half of ``CACHED_WORDS`` are kept here and half in ``older``, from which
    words in use come back, so frequent words stay when rare ones are dropped.
    """

    def __init__(self, definition: str):
        super().__init__()
        self.older: dict[bytes, bytes] = {}
        self.tokenizer = Tokenizer.from_str(definition)
        merges, ids = letter_merges(json.loads(definition))
        self.merge = merges._core_bpe.encode_single_piece
        self.packed = [i.to_bytes(4, "little") for i in ids]
        self.marks = {"": b""} | {mark: self.whole(mark) for mark in ".,;:!?"}

    def whole(self, word: str) -> bytes:
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def __missing__(self, word: bytes) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            ids = self.new_word(word)
        if len(self) >= CACHED_WORDS // 2:
            self.older = dict(self)
            self.clear()
        self[word] = ids
        return ids

    def new_word(self, word: bytes) -> bytes:
        text = word.decode()
        plain = PLAIN_WORD.fullmatch(text.lower())
        if plain:
            return b"".join([self.packed[i] for i in self.merge(plain[1].encode() + b"\xff")]) + self.marks[plain[2]]
        return self.whole(text)

    def encode(self, text: str | None) -> bytes:
        return b"".join(map(self.__getitem__, (text or "").encode().split()))


@lru_cache(maxsize=1)
def word_encoder(definition: str) -> WordEncoder:
    """A worker keeps its encoder, and the words it has met, from task to task."""
    return WordEncoder(definition)


def _fillings(lengths: list[int], window: int, depth: int) -> list[tuple[int, ...]]:
    """All combinations of ``depth`` (2 or 3) lengths, smallest first, that add up to the window."""
    there = set(lengths)
    if depth == 2:
        return [(a, window - a) for a in lengths if 2 * a <= window and window - a in there]
    return [(a, b, window - a - b) for i, a in enumerate(lengths) if 3 * a <= window
            for b in lengths[i:] if a + 2 * b <= window and window - a - b in there]


def repeat_counts(counts: list[int], window: int, depth: int, sweeps: int = 3) -> list[tuple[tuple[int, ...], int]]:
    """Combinations and how often to use each, by non-negative least squares.

    Minimises the squared difference between the histogram ``counts`` and what
    the combinations use, by cyclic coordinate descent. The result is rounded
    and never uses more than there is; ``counts`` is reduced by it.
    """
    fillings = _fillings([n for n in range(1, window) if counts[n]], window, depth)
    rest, repeats = list(map(float, counts)), [0.0] * len(fillings)
    scale = [1 / sum(f.count(n) for n in f) for f in fillings]
    for _ in range(sweeps):
        for j, filling in enumerate(fillings):
            step = scale[j] * sum(rest[n] for n in filling)
            step = max(step, -repeats[j])
            if step:
                repeats[j] += step
                for n in filling:
                    rest[n] -= step
    used = []
    for j in sorted(range(len(fillings)), key=repeats.__getitem__, reverse=True):
        if repeats[j] < 0.5:
            break
        filling = fillings[j]
        times = min(round(repeats[j]), *(counts[n] // filling.count(n) for n in filling))
        if times > 0:
            used.append((filling, times))
            for n in filling:
                counts[n] -= times
    return used


class Packer:
    """Turns pieces ``(document, start, length)`` into sequences."""

    def __init__(self, window: int):
        self.window = window
        self.open: list[tuple] = []

    def block(self, pieces: list[tuple]) -> Iterator[list[tuple]]:
        """Full windows from the pieces of a block; at most one window stays open."""
        by_length: list[list[tuple]] = [[] for _ in range(self.window + 1)]
        for piece in pieces:
            by_length[piece[2]].append(piece)
        yield from ([piece] for piece in by_length[self.window])
        counts = list(map(len, by_length))
        for depth in (2, 3):
            for filling, times in repeat_counts(counts, self.window, depth):
                for _ in range(times):
                    yield [by_length[n].pop() for n in filling]
        yield from self.greedy([piece for same in by_length[:self.window] for piece in same])

    def greedy(self, rest: list[tuple]) -> Iterator[list[tuple]]:
        """``rest`` is in order of length."""
        room = self.window - sum(p[2] for p in self.open)
        while rest:
            at = bisect_right(rest, room, key=lambda p: p[2])
            if at:
                piece = rest.pop(at - 1)
            else:
                document, start, length = rest.pop(0)
                piece = (document, start, room)
                left = (document, start + room, length - room)
                rest.insert(bisect_right(rest, left[2], key=lambda p: p[2]), left)
            self.open.append(piece)
            room -= piece[2]
            if not room:
                yield self.open
                self.open, room = [], self.window

    def close(self) -> Iterator[list[tuple]]:
        """The open window as sequences whose lengths are falling powers of two."""
        rest = self.open[::-1]
        while rest:
            room = 1 << (sum(p[2] for p in rest).bit_length() - 1)
            sequence = []
            while room:
                document, start, length = rest.pop()
                taken = min(length, room)
                sequence.append((document, start, taken))
                if taken < length:
                    rest.append((document, start + taken, length - taken))
                room -= taken
            yield sequence
        self.open = []


def pack_documents(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text",
                   window: int = WINDOW, end_id: int = END_ID, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """One row per piece: where it comes from, where it goes, and its token ids.

    ``tokenizer`` is the path of a tokenizer definition, read here once.
    ``ids`` holds little-endian unsigned 32-bit integers.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], dtype="<u4").tobytes()
    schema = T.StructType([
        T.StructField("doc_id", docs.schema[key].dataType), T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()), T.StructField("doc_tokens", T.LongType()),
        T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType()),
        T.StructField("ids", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = word_encoder(definition.value), Packer(window)
        sequence_id = TaskContext.get().partitionId() << 32
        id_type = None

        def rows(sequences: tuple[list[tuple], ...]) -> pa.RecordBatch:
            nonlocal sequence_id
            columns: list[list] = [[] for _ in schema]
            for sequence in sequences:
                offset = 0
                for (doc_id, ids), start, length in sequence:
                    row = (doc_id, start, length, len(ids) // 4, sequence_id, offset, ids[4 * start:4 * (start + length)])
                    for column, value in zip(columns, row):
                        column.append(value)
                    offset += length
                sequence_id += 1
            types = [id_type, *[pa.int64()] * 5, pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=schema.names)

        pieces, held = [], 0
        for batch in batches:
            id_type = batch.schema.field(0).type
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_py()) + end
                document, n = (doc_id, ids), len(ids) // 4
                pieces.extend((document, start, min(window, n - start)) for start in range(0, n, window))
                held += n
                if held >= block_tokens:
                    yield from map(rows, batched(packer.block(pieces), SEQUENCES_A_BATCH))
                    pieces, held = [], 0
        yield from map(rows, batched(packer.block(pieces), SEQUENCES_A_BATCH))
        yield from map(rows, batched(packer.close(), SEQUENCES_A_BATCH))

    return in_small_batches(docs).select(F.col(key).alias("doc_id"), F.col(text).alias("text")).mapInArrow(run, schema)


def packed_documents(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Every document's pieces in sequences of 2048 tokens, with a checksum of their ids."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_corpus(spark, root, "documents"), path).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
