"""Words, their hashes and n-grams, computed for many documents at once with NumPy.

A word is a run of characters other than the ASCII white space (space, tab,
line feed, vertical tab, form feed, carriage return). UTF-8 keeps those six
bytes apart from every other character, so words are found on the bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
# Text held in one NumPy step of a task; a longer document forms a step of its own.
# Its arrays take some fifty times as much memory.
STEP_BYTES = 512 << 10
COUNTED_BYTES = 2 << 20  # where only the counts of a step are sent on: the longer it is, the fewer they are


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of a data folder."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def id_and_text(docs: DataFrame) -> DataFrame:
    """The two columns the operators read, a missing text as an empty one."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))


def filter_rows(docs: DataFrame, choose: Callable[[pa.RecordBatch], np.ndarray]) -> DataFrame:
    """The documents for which ``choose`` is true, with all their columns; nothing is shuffled.

    ``choose`` gets batches with the columns ``doc_id`` and ``text``, a missing text as an empty one.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            texts = pc.fill_null(batch.column("text"), "")
            seen = pa.record_batch([batch.column("doc_id"), texts], ["doc_id", "text"])
            yield batch.filter(pa.array(np.asarray(choose(seen), dtype=bool)))

    return docs.mapInArrow(run, docs.schema)


def steps(batches: Iterable[pa.RecordBatch], step_bytes: int = STEP_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each piece holds about ``step_bytes`` of text, and at least one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column("text")), 0)
        size = np.cumsum(lengths.to_numpy(zero_copy_only=False).astype(np.int64))
        first = 0
        while first < batch.num_rows:
            before = size[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(size, before + step_bytes, side="right")))
            yield batch.slice(first, last - first)
            first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values (the finishing steps of the SplitMix64 generator)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def multipliers(count: int, seed: int) -> np.ndarray:
    """``count`` fixed odd 64-bit multipliers for sums that depend on order."""
    return mix(np.arange(1, count + 1, dtype=np.uint64) + np.uint64(seed << 32)) | np.uint64(1)


@dataclass(frozen=True)
class Words:
    """The words of several documents in a row; document ``d`` has words ``first[d]:first[d + 1]``."""

    hashes: np.ndarray  # uint64, one per word
    first: np.ndarray  # int64, one more than documents

    def ngrams(self, size: int, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the ``size`` words from each word on, and whether they lie in one document."""
        n = len(self.hashes)
        whole = np.zeros(n, dtype=bool)
        out = np.zeros(n, dtype=np.uint64)
        if n >= size:
            for k, factor in enumerate(multipliers(size, seed)):
                out[: n - size + 1] += self.hashes[k : n - size + 1 + k] * factor
            ends = np.repeat(self.first[1:], np.diff(self.first))
            whole = np.arange(n) + size <= ends
        return mix(out), whole


def words_of(texts: pa.Array, fold_case: bool = False, letters: int | None = None) -> Words:
    """Find and hash the words of each text; ``fold_case`` lower-cases A to Z first.

    With ``letters``, only so many bytes at the start of each word count.
    """
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    low, high = int(at[0]), int(at[-1])
    bounds = at - low
    if high == low:
        return Words(np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64))
    raw = np.frombuffer(data, dtype=np.uint8)[low:high]
    inside = ~((raw == 32) | ((raw >= 9) & (raw <= 13)))
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    doc_starts = bounds[:-1][bounds[:-1] < len(raw)]
    begins[doc_starts] = inside[doc_starts]  # texts lie side by side without a gap
    starts = np.flatnonzero(begins[inside])  # in the text without white space
    if not len(starts):
        return Words(np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64))
    letter = raw[inside]
    if fold_case:
        letter = np.where((letter >= 65) & (letter <= 90), letter + 32, letter)
    first = np.concatenate([[0], np.cumsum(begins)])[bounds]
    return Words(hash_parts(letter, starts, letters), first.astype(np.int64))


def hash_parts(raw: np.ndarray, starts: np.ndarray, letters: int | None = None) -> np.ndarray:
    """A 64-bit hash of the bytes from each start to the next; with ``letters``, of only so many of them."""
    lengths = np.diff(np.append(starts, len(raw)))
    place = np.arange(len(raw)) - np.repeat(starts, lengths)
    factors = multipliers(int(lengths.max()), 7)
    if letters is not None:
        factors[letters:] = 0
    return mix(np.add.reduceat((raw.astype(np.uint64) + np.uint64(1)) * factors[place], starts))
