"""Counting the tokens of whole texts under a unigram vocabulary, without making the tokens.

A unigram tokenizer cuts each word into the pieces with the highest summed
score. An Aho-Corasick automaton finds every piece that occurs in a word in
one pass, and the Viterbi search keeps only the best score and the number of
pieces up to each character.

The rules are those of the unigram model with byte fallback: words begin at a
space, which belongs to them and is written as :data:`SPACE`; the first word
gets one if it has none; of equally good cuts, the one whose last piece is longer wins; a
character that no piece covers costs more than any piece and counts as one
token for each of its UTF-8 bytes.
"""

from __future__ import annotations

import math
import os
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from retailpulse.llm.text import documents, id_and_text, steps

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
KEPT_CHARS = 8_000_000


def default_vocabulary() -> str:
    """The piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def read_pieces(model: str) -> dict[str, float]:
    """The scored pieces of a sentencepiece model, without control and byte pieces."""
    from sentencepiece import SentencePieceProcessor

    with open(model, "rb") as file:
        loaded = SentencePieceProcessor(model_proto=file.read())
    ids = range(loaded.get_piece_size())
    return {loaded.id_to_piece(i): loaded.get_score(i) for i in ids
            if not (loaded.is_control(i) or loaded.is_unknown(i) or loaded.is_unused(i) or loaded.is_byte(i))}


class Counter:
    """Token counts of words, each distinct word counted once while it is remembered."""

    def __init__(self, pieces: tuple[tuple[str, float], ...]):
        from ahocorasick import Automaton

        self.automaton = Automaton()
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score))
        if pieces:
            self.automaton.make_automaton()
        self.find = self.automaton.iter if pieces else lambda word: ()
        self.letters = {piece for piece, _ in pieces if len(piece) == 1}
        self.unknown = min((score for _, score in pieces), default=0.0) - UNKNOWN_PENALTY
        self.known: dict[str, int] = {}
        self.kept = 0

    def count_word(self, word: str) -> int:
        """Tokens of the best cut of ``word``."""
        size = len(word)
        score, count = [0.0] + [-math.inf] * size, [0] * (size + 1)
        gaps = deque(i for i, letter in enumerate(word) if letter not in self.letters)
        # Pieces come in the order of their ends, and of those with one end the longest first.
        for last, (length, value) in chain(self.find(word), [(size, (0, 0.0))]):
            while gaps and gaps[0] < last:  # all pieces that end there have been seen
                self.skip(word, gaps.popleft(), score, count)
            if length and score[last + 1 - length] + value > score[last + 1]:
                score[last + 1] = score[last + 1 - length] + value
                count[last + 1] = count[last + 1 - length] + 1
        return count[size]

    def skip(self, word: str, at: int, score: list[float], count: list[int]) -> None:
        """Offer the character at ``at``, which is no piece, as an unknown one."""
        if score[at] + self.unknown > score[at + 1]:
            score[at + 1] = score[at] + self.unknown
            count[at + 1] = count[at] + len(word[at].encode())

    def count(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text, none of them missing; an empty one has none."""
        if self.kept > KEPT_CHARS:
            self.known, self.kept = {}, 0
        spaced = pc.replace_substring_regex(pc.replace_substring(texts, SPACE, " "), "^ ", "")
        words = pc.split_pattern(spaced, " ")
        numbered = words.flatten().dictionary_encode()
        distinct = numbered.dictionary.to_pylist()
        for word in distinct:
            if word not in self.known:
                self.known[word] = self.count_word(SPACE + word)
                self.kept += len(word)
        counts = np.array([self.known[word] for word in distinct], dtype=np.int64)[numbered.indices.to_numpy()]
        ends = np.cumsum(words.value_lengths().to_numpy())
        totals = np.diff(np.concatenate([[0], np.cumsum(counts)])[np.append(0, ends)])
        return np.where(pc.equal(texts, "").to_numpy(zero_copy_only=False), 0, totals)


@lru_cache(maxsize=2)
def counter(pieces: tuple[tuple[str, float], ...]) -> Counter:
    """The worker's counter for a vocabulary; later tasks of the worker reuse it."""
    return Counter(pieces)


def count_tokens(docs: DataFrame, pieces: dict[str, float]) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every text; a missing text has none. Nothing is shuffled."""
    vocabulary = tuple(pieces.items())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(vocabulary).count
        for batch in steps(batches):
            yield pa.record_batch([batch.column("doc_id"), pa.array(count(batch.column("text")))], ["doc_id", "n_tokens"])

    return id_and_text(docs).mapInArrow(run, "doc_id long, n_tokens long")


def unigram_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document under the default piece vocabulary."""
    return count_tokens(documents(spark, folder), read_pieces(default_vocabulary()))
