"""Count the tokens of whole texts under a unigram vocabulary, without making the tokens.

A unigram tokenizer splits a word into the pieces with the highest total score.
To count them, dynamic programming needs two numbers per position: the best
score up to there and how many pieces it takes. An Aho-Corasick automaton finds
all pieces that end at each position in one pass over the word.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import chain, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources import warehouse

SPACE = "▁"
# An unknown character scores this much less than the vocabulary's worst piece.
UNKNOWN_PENALTY = 10.0
CACHED_WORDS = 600_000
TEXTS_AT_ONCE = 2_000
CHARACTERS_AT_ONCE = 300_000


class PieceCounter:
    """Counts pieces as a unigram tokenizer with a ``SPACE`` before each word would.

    Of equally good splits, the one whose last piece is longest wins, at every
    position. A run of unknown characters is one token, or with
    ``byte_fallback`` a token for each of its UTF-8 bytes.
    """

    def __init__(self, pieces: list[tuple[str, float]], byte_fallback: bool = True):
        self.pieces, self.byte_fallback = pieces, byte_fallback
        self.known: dict[str, int] = {}

    def __getstate__(self) -> dict:
        return {"pieces": self.pieces, "byte_fallback": self.byte_fallback, "known": {}}

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for at, (piece, _) in enumerate(self.pieces):
            found.add_word(piece, at)
        found.make_automaton()
        return found

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.array([len(piece) for piece, _ in self.pieces] + [1])

    @cached_property
    def scores(self) -> np.ndarray:
        """The score of each piece, then that of an unknown character."""
        scores = [score for _, score in self.pieces]
        return np.array(scores + [min(scores) - UNKNOWN_PENALTY])

    def count_words(self, words: list[str]) -> list[int]:
        """Pieces of each word, all words at once: step n settles the n-th character of every word."""
        text = "".join(f" {SPACE}{word}" for word in words)
        sizes = np.array([len(word) + 2 for word in words])
        starts = np.cumsum(sizes) - sizes
        ends, piece = np.fromiter(chain.from_iterable(self.automaton.iter(text)), np.int64).reshape(-1, 2).T
        strange = np.ones(len(text), bool)
        strange[starts] = False
        strange[ends[self.lengths[piece] == 1]] = False
        unknown = np.flatnonzero(strange)
        ends = np.concatenate([ends, unknown])
        piece = np.concatenate([piece, np.full(len(unknown), len(self.pieces))])
        step = ends - np.repeat(starts, sizes)[ends]
        # Of the pieces that end at one character the longest comes first, an unknown character last.
        order = np.lexsort((piece == len(self.pieces), -self.lengths[piece], ends, step))
        ends, piece, step = ends[order], piece[order], step[order]
        before, gains = ends - self.lengths[piece], self.scores[piece]
        best, count, unknown_end = np.zeros(len(text)), np.zeros(len(text), np.int64), np.zeros(len(text), bool)
        edges = np.searchsorted(step, np.arange(1, sizes.max() + 1))
        for low, high in pairwise(edges.tolist()):
            end, start = ends[low:high], before[low:high]
            total = best[start] + gains[low:high]
            first = np.flatnonzero(np.diff(end, prepend=-1))
            top = np.maximum.reduceat(total, first)
            winners = np.flatnonzero(total == np.repeat(top, np.diff(first, append=len(end))))
            winners = winners[np.diff(end[winners], prepend=-1) != 0]
            end, start, is_unknown = end[winners], start[winners], piece[low:high][winners] == len(self.pieces)
            added = np.ones(len(end), np.int64)
            for i in np.flatnonzero(is_unknown):
                added[i] = len(text[end[i]].encode()) if self.byte_fallback else not unknown_end[start[i]]
            best[end], count[end], unknown_end[end] = top, count[start] + added, is_unknown
        return count[starts + sizes - 1].tolist()

    def learn(self, words: Iterable[str]) -> None:
        """Count words not met before, those of similar length together."""
        group, size = [], 0
        for word in sorted(words, key=len):
            group.append(word)
            size += len(word) + 2
            if size > CHARACTERS_AT_ONCE:
                self.known.update(zip(group, self.count_words(group)))
                group, size = [], 0
        if group:
            self.known.update(zip(group, self.count_words(group)))

    def count(self, texts: list[str | None]) -> list[int]:
        """Pieces of each text."""
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        new: set[str] = set()
        for text in texts:
            new.update(_words(text))
        self.learn(new - self.known.keys())
        return [sum(map(self.known.__getitem__, _words(text))) for text in texts]


def _words(text: str | None) -> list[str]:
    return text.replace(SPACE, " ").removeprefix(" ").split(" ") if text else []


def count_tokens(
    docs: DataFrame, pieces: list[tuple[str, float]], *, id_col: str = "doc_id", text_col: str = "text",
    byte_fallback: bool = True,
) -> DataFrame:
    """``id_col`` and ``n_tokens`` of every row's whole text; a null or empty text has none."""
    counter = PieceCounter(pieces, byte_fallback)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                counts = counter.count(part["text"].to_pylist())
                yield pa.record_batch({"id": part["id"], "n_tokens": pa.array(counts, pa.int64())})

    kind = dict(docs.dtypes)[id_col]
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {kind}, n_tokens long").withColumnRenamed("id", id_col)


def read_pieces(path: str) -> list[tuple[str, float]]:
    """The ordinary pieces of a sentencepiece model and their scores."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ordinary = lambda i: not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size()) if ordinary(i)]


def token_count_report(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's number of tokens, with the scores of a 32,000-piece vocabulary."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(warehouse.table(spark, folder, "documents"), read_pieces(path))
