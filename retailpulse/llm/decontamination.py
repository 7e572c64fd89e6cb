"""Finding benchmark items in a corpus, also where some of their words were changed.

Edit distance is costly to search by. But if at most ``k`` words of an item were
edited and the item is cut into ``k + 1`` pieces, one piece has come through
whole. So documents are searched for exact copies of the pieces, which misses
nothing, however long the item is and wherever its edits are. Where a piece
occurs, enough of the item's other words have to lie about where the piece
puts them; what is left is checked by its exact edit distance.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailpulse.llm.text import Words, documents, filter_rows, id_and_text, steps, words_of

PIECE_WORDS = 8  # of a longer piece, only so many words are looked up
LEAST_WORDS = 8  # of an item that makes a document a leak
ITEMS_AT_ONCE = 20_000
WORDS_AT_ONCE = 1 << 20
TABLE_BITS = 22
MATCHES = "doc_id long, item_id long, first_word long, distance int, item_words int"


@dataclass(frozen=True)
class Items:
    """Benchmark items with the sorted keys of their pieces."""

    ids: list[int | None]
    words: Words
    allowed: np.ndarray  # for each item, how many of its words may be edited
    sizes: list[int]  # of the pieces, in words
    keys: np.ndarray
    item: np.ndarray  # for each key, the item and the word in it where the piece begins
    offset: np.ndarray
    table: np.ndarray  # whether some key has these first bits

    @classmethod
    def of(cls, ids: list[int | None], texts: list[str | None], similarity: float, least_words: int) -> Items:
        words = words_of(pa.array([text or "" for text in texts], pa.string()), fold_case=True)
        length = np.diff(words.first)
        allowed = ((1 - similarity) * length + 1e-9).astype(np.int64)
        pieces = np.where(length >= max(1, least_words), allowed + 1, 0)
        item = np.repeat(np.arange(len(length)), pieces)
        piece = np.arange(len(item)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        offset = piece * length[item] // pieces[item]
        size = np.minimum((piece + 1) * length[item] // pieces[item] - offset, PIECE_WORDS)
        sizes = np.unique(size).tolist()
        keys = np.zeros(len(item), np.uint64)
        for some in sizes:
            chosen = size == some
            keys[chosen] = words.ngrams(some, seed=some)[0][(words.first[item] + offset)[chosen]]
        order = np.argsort(keys, kind="stable")
        table = np.zeros(1 << TABLE_BITS, dtype=bool)
        table[keys >> np.uint64(64 - TABLE_BITS)] = True
        return cls(ids, words, allowed, sizes, keys[order], item[order], offset[order], table)

    def candidates(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``keys`` that have an item's key, each with a place in :attr:`keys`."""
        likely = np.flatnonzero(self.table[keys >> np.uint64(64 - TABLE_BITS)])
        low = np.searchsorted(self.keys, keys[likely], side="left")
        count = np.searchsorted(self.keys, keys[likely], side="right") - low
        within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        return np.repeat(likely, count), np.repeat(low, count) + within


def nearest(item: np.ndarray, text: np.ndarray) -> int:
    """Least edit distance, in words, between ``item`` and any part of ``text``."""
    places = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, dtype=np.int64)
    for i, word in enumerate(item):
        best = np.empty_like(row)
        best[0] = i + 1
        best[1:] = np.minimum(row[:-1] + (text != word), row[1:] + 1)
        row = np.minimum.accumulate(best - places) + places  # words that only the text has
    return int(row.min())


def likely(items: Items, words: Words, item: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Whether enough words of ``item`` lie about where they would if it began at ``start``.

    Unedited words are moved by at most as many places as words were edited.
    """
    high = np.uint64(0xFFFFFFFF << 32)
    places = np.sort((words.hashes & high) | np.arange(len(words.hashes), dtype=np.uint64))
    places = np.append(places, np.uint64(0xFFFFFFFFFFFFFFFF))
    length = np.diff(items.words.first)[item]
    keep = np.zeros(len(item), dtype=bool)
    cuts = np.flatnonzero(np.diff(np.cumsum(length) // WORDS_AT_ONCE)) + 1
    for part in np.split(np.arange(len(item)), cuts):
        count, chosen = length[part], item[part]
        begins = np.cumsum(count) - count
        within = np.arange(count.sum()) - np.repeat(begins, count)
        word = items.words.hashes[np.repeat(items.words.first[chosen], count) + within] & high
        at, moved = np.repeat(start[part], count) + within, np.repeat(items.allowed[chosen], count)
        following = places[np.searchsorted(places, word | np.maximum(at - moved, 0).astype(np.uint64))]
        near = following <= (word | np.maximum(at + moved, 0).astype(np.uint64))
        if len(part):
            keep[part] = np.add.reduceat(near, begins, dtype=np.int64) >= count - items.allowed[chosen]
    return keep


def find_in(items: Items, batch: pa.RecordBatch) -> dict[tuple[int, int], tuple[int, int]]:
    """For each (row, item) that matches, the least distance and about where the item begins."""
    words = words_of(batch.column("text"), fold_case=True)
    found = [np.zeros((3, 0), np.int64)]
    for size in items.sizes:
        keys, whole = words.ngrams(size, seed=size)
        at, key = items.candidates(keys)
        at, key = at[whole[at]], key[whole[at]]
        owner = np.searchsorted(words.first, at, side="right") - 1
        found.append(np.stack([owner, items.item[key], at - items.offset[key]]))
    owner, item, start = np.unique(np.concatenate(found, axis=1), axis=1)
    keep = likely(items, words, item, start)
    pairs = set(zip(owner[keep].tolist(), item[keep].tolist(), (start[keep] // 8).tolist()))
    best: dict[tuple[int, int], tuple[int, int]] = {}
    for doc, item, place in sorted(pairs):
        if best.get((doc, item), (1, 0))[0] == 0:
            continue
        wanted = items.words.hashes[items.words.first[item] : items.words.first[item + 1]]
        allowed = int(items.allowed[item])
        low, high = int(words.first[doc]), int(words.first[doc + 1])
        first = max(low, 8 * place - allowed)
        distance = nearest(wanted, words.hashes[first : min(high, 8 * place + 8 + len(wanted) + allowed)])
        if distance <= allowed:
            found_here = (distance, max(0, 8 * place - low))
            best[doc, item] = min(found_here, best.get((doc, item), found_here))
    return best


def blocks_of(items: DataFrame, similarity: float, least_words: int = 1) -> Iterator[Items]:
    """The items in blocks of about :data:`ITEMS_AT_ONCE`, so that a task holds one block at a time."""
    count = max(1, -(-items.count() // ITEMS_AT_ONCE))
    for block in range(count):
        chosen = items.where(F.pmod(F.xxhash64("text"), F.lit(count)) == block)
        rows = chosen.select(F.col("item_id").cast("long"), "text").distinct().collect()
        yield Items.of([row.item_id for row in rows], [row.text for row in rows], similarity, least_words)


def find_items(docs: DataFrame, items: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Items that occur in documents with at most ``1 - similarity`` of their words edited.

    Case is ignored. Returns one row per document and item: ``doc_id``,
    ``item_id``, ``first_word`` (about where it begins), ``distance`` (least
    number of edited words) and ``item_words``. Items too short for an edit are
    found where they occur exactly. A missing text is an empty one, and an item
    without words is found nowhere.
    """

    def search(block: Items) -> DataFrame:
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            lengths = np.diff(block.words.first)
            for batch in steps(batches):
                best = find_in(block, batch)
                doc_ids = batch.column("doc_id").to_pylist()
                rows = [(doc_ids[doc], block.ids[item], place, distance, int(lengths[item]))
                        for (doc, item), (distance, place) in best.items()]
                if rows:
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        return id_and_text(docs).mapInArrow(run, MATCHES)

    names = ["doc_id", "item_id", "first_word", "distance", "item_words"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32()]
    return reduce(DataFrame.union, [search(block) for block in blocks_of(items, similarity)])


def drop_leaks(docs: DataFrame, items: DataFrame, similarity: float = 0.8, least_words: int = LEAST_WORDS) -> DataFrame:
    """The documents that hold no item, with all their columns; see :func:`find_items`.

    Items under ``least_words`` words don't count: ordinary text holds many of them by chance.
    """

    def clean(block: Items, batch: pa.RecordBatch) -> np.ndarray:
        keep = np.ones(batch.num_rows, dtype=bool)
        keep[[doc for doc, _ in find_in(block, batch)]] = False
        return keep

    for block in blocks_of(items, similarity, least_words):
        docs = filter_rows(docs, partial(clean, block))
    return docs


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that a document contains, exactly or with up to a fifth of its words edited."""
    return find_items(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
