"""Exact n-gram Jaccard join of a whole corpus with itself, heavy and light sets apart.

A document is the set of its word n-grams. Two sets link if their Jaccard
similarity reaches a threshold; documents connected by links form a group.

* Equal sets are folded into one before anything else.
* Light (small) sets are joined by listing all their subsets of the size that a
  link needs: two sets link just if they share one. All sets with a subset are
  linked to the smallest of them, which keeps groups whole without all pairs.
* Heavy sets are joined by scanning inverted lists. Only a set's rarest n-grams
  are listed, as many as a linked set can't all miss. The place of an n-gram in
  that order bounds the size of the sets that it can lead to, so most entries
  drop out of the lists before they are scanned. In each list, parity bitmaps
  rule out sets that differ too much; what is left over forms candidate groups,
  in which the sets themselves decide. Lists and groups too large for one task
  are cut into blocks, and each pair of blocks is compared.
* A set is light as long as it has fewer subsets than scanning lists would cost.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache
from itertools import combinations
from math import comb, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailpulse.llm.components import components
from retailpulse.llm.running import written
from retailpulse.llm.text import COUNTED_BYTES, documents, id_and_text, mix, steps, words_of

LISTED_COST = 10  # a listed n-gram costs as much as so many subsets
FREQUENT_IN_STEP = 8
FREQUENT_KEPT = 1 << 16
LEAST_BITS, MOST_BITS = 256, 8192  # of a bitmap
LIST_AT_ONCE = 2048  # sets in a block of a list
GROUP_ELEMENTS = 2_000_000
GROUP_STEPS = 4_000_000_000  # sets x elements compared in a group, or in a pair of its blocks


class Threshold:
    """Set sizes that a similarity of ``percent`` in a hundred asks for, in whole numbers."""

    def __init__(self, percent: int):
        self.percent = percent
        self.light = 0
        while self.subsets(self.light + 1) <= LISTED_COST * self.listed(self.light + 1):
            self.light += 1
        self.heavy = self.least(self.light + 1)  # lists hold all sets that can link to a heavy one

    def least(self, size: int) -> int:
        """Smallest set that can link to one of ``size``; they share as many elements at least."""
        return -(-self.percent * size // 100)

    def shared(self, a, b):
        """Elements that linked sets of sizes ``a`` and ``b`` share at least."""
        return -(-self.percent * (a + b) // (100 + self.percent))

    def apart(self, a, b):
        """Elements that only one of two linked sets has, at most."""
        return a + b - 2 * self.shared(a, b)

    def listed(self, size):
        """Elements of a set of which a linked set, in any fixed order, has one among its own."""
        return size - -(-self.percent * size // 100) + 1

    def largest(self, size, place):
        """Largest set that can link to one of ``size`` if the first element they share is at ``place`` in its order."""
        return (100 + self.percent) * (size - place) // self.percent - size

    def band(self, size: Column) -> Column:
        """A number for each range of sizes; linked sets are in the same band or in neighbouring ones."""
        return F.floor(F.log(size) / (log(100 / self.percent) * (1 + 1e-9))).cast("int")

    def subset_sizes(self, size: int) -> list[int]:
        partners = range(self.least(size), 100 * size // self.percent + 1)
        return sorted({self.shared(size, other) for other in partners if self.shared(size, other) <= min(size, other)})

    def subsets(self, size: int) -> int:
        return sum(comb(size, part) for part in self.subset_sizes(size))


def ngram_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of each text, as (text, n-gram) pairs in order. A shorter text is one n-gram."""
    found = words_of(texts, fold_case=True)
    counts = np.diff(found.first)
    grams, whole = found.ngrams(words, seed=words)
    owner = np.repeat(np.arange(len(texts)), counts)
    owners, values = [owner[whole]], [grams[whole]]
    for size in range(1, words):
        short = np.flatnonzero(counts == size)
        owners.append(short)
        values.append(found.ngrams(size, seed=size)[0][found.first[short]])
    owner, value = np.concatenate(owners), np.concatenate(values)
    order = np.lexsort((value, owner))
    owner, value = owner[order], value[order]
    new = np.ones(len(owner), dtype=bool)
    new[1:] = (owner[1:] != owner[:-1]) | (value[1:] != value[:-1])
    return owner[new], value[new]


@cache
def choices(size: int, count: int) -> np.ndarray:
    """All ways to choose ``count`` of ``size`` places, one per row."""
    return np.array(list(combinations(range(size), count)), dtype=np.int64).reshape(comb(size, count), count)


def frequent_ngrams(docs: DataFrame, words: int) -> np.ndarray:
    """N-grams that many documents share, the most frequent last.

    They only set the order in which n-grams are listed; the join is exact in
    any order. At most :data:`FREQUENT_KEPT` are kept.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, COUNTED_BYTES):
            sets = [ngram_sets(part.column("text"), words)[1] for part in steps([batch])]
            value, count = np.unique(np.concatenate(sets), return_counts=True)
            often = count >= FREQUENT_IN_STEP
            yield pa.record_batch([pa.array(value[often].view(np.int64)), pa.array(count[often])], ["ngram", "docs"])

    top = (docs.mapInArrow(run, "ngram long, docs long").groupBy("ngram").agg(F.sum("docs").alias("docs"))
           .orderBy(F.desc("docs"), "ngram").limit(FREQUENT_KEPT).collect())
    return np.array([row.ngram for row in reversed(top)], dtype=np.int64).view(np.uint64)


def sketch(docs: DataFrame, words: int, threshold: Threshold, frequent: np.ndarray) -> DataFrame:
    """One row per document: the set's size and fingerprint, its listed n-grams, subsets and bitmap."""
    order = np.argsort(frequent)
    known, rank = frequent[order], order.astype(np.uint64) | np.uint64(1 << 63)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            owner, value = ngram_sets(batch.column("text"), words)
            size = np.bincount(owner, minlength=batch.num_rows)
            first = np.concatenate([[0], np.cumsum(size)])
            place = value >> np.uint64(1)
            if len(known):
                at = np.minimum(np.searchsorted(known, value), len(known) - 1)
                place = np.where(known[at] == value, rank[at], place)
            rare = value[np.lexsort((place, owner))].view(np.int64)
            mixed = [mix(value ^ np.uint64(salt)) for salt in (0x5BD1E995, 0x27D4EB2F)]
            rows = []
            for doc in range(batch.num_rows):
                n, a, b = int(size[doc]), first[doc], first[doc + 1]
                total = [int(m[a:b].sum(dtype=np.uint64)) for m in mixed]
                listed = rare[a : a + threshold.listed(n)] if n >= threshold.heavy else rare[:0]
                subsets: list[dict] = []
                if 0 < n <= threshold.light:
                    for part in threshold.subset_sizes(n):
                        left_out = mixed[0][a:b][choices(n, n - part)].sum(axis=1, dtype=np.uint64)
                        keys = (np.uint64(total[0]) - left_out).view(np.int64)
                        subsets += [{"key": int(key), "part": part} for key in keys]
                bitmap = b""
                if len(listed):
                    bits = min(max(1 << (n - 1).bit_length(), LEAST_BITS), MOST_BITS)
                    parity = np.bincount((value[a:b] % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
                    bitmap = np.packbits(parity.astype(bool)).tobytes()
                rows.append((n, *np.array(total, np.uint64).view(np.int64).tolist(), listed, subsets, bitmap))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
            yield pa.record_batch([batch.column("doc_id"), *columns], names)

    names = ["doc_id", "size", "set_a", "set_b", "listed", "subsets", "bitmap"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()),
             pa.list_(pa.struct({"key": pa.int64(), "part": pa.int32()})), pa.binary()]
    return docs.mapInArrow(run, "doc_id long, size long, set_a long, set_b long, listed array<long>, "
                                "subsets array<struct<key:long,part:int>>, bitmap binary")


def block_pairs(member: str) -> Column:
    """Each pair of blocks that holds ``member``'s own, one per row; its group has ``blocks`` of them."""
    block = F.pmod(F.xxhash64(member), F.col("blocks")).cast("int")
    return F.explode(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                                 lambda other: F.struct(F.least(block, other).alias("left"),
                                                        F.greatest(block, other).alias("right"))))


def groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Rows with equal ``keys``, which lie together, as one table."""
    held: list[pa.RecordBatch] = []
    held_key = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(key).to_numpy() for key in keys]
        change = np.any([column[1:] != column[:-1] for column in columns], axis=0)
        bounds = [0, *(np.flatnonzero(change) + 1).tolist(), batch.num_rows]
        for a, b in zip(bounds[:-1], bounds[1:]):
            key = tuple(column[a] for column in columns)
            if held and key != held_key:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
            held_key = key
    if held:
        yield pa.Table.from_batches(held)


def grow(count: int, linked) -> Iterator[tuple[int, int]]:
    """Links that hold each component together; ``linked(i, others)`` tells which others ``i`` links to.

    Each member is only compared with those not yet reached.
    """
    left = np.arange(count)
    while len(left):
        waiting, left = [int(left[0])], left[1:]
        while waiting and len(left):
            member = waiting.pop()
            hit = linked(member, left)
            for other in left[hit].tolist():
                yield member, other
                waiting.append(other)
            left = left[~hit]


def fold(bitmaps: np.ndarray, width: int) -> np.ndarray:
    """The bitmaps that the same sets have with ``width`` words of 64 bits, a power of two."""
    return np.bitwise_xor.reduce(bitmaps.reshape(len(bitmaps), -1, width), axis=1)


def scan_lists(threshold: Threshold):
    """Candidate links within each inverted list, or pair of its blocks, by size, place and bitmap."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: set[tuple[int, int]] = set()
        for table in groups(batches, ["ngram", "left", "right"]):
            if table.num_rows < 2:
                continue
            ids, size, largest = table["doc_id"].to_pylist(), table["size"].to_numpy(), table["largest"].to_numpy()
            bitmaps = table["bitmap"].to_pylist()
            width = np.array([len(bitmap) // 8 for bitmap in bitmaps])
            row = np.zeros(len(ids), dtype=np.int64)
            maps = {}
            for wide in np.unique(width).tolist():
                own = np.flatnonzero(width == wide)
                row[own] = np.arange(len(own))
                maps[wide] = np.frombuffer(b"".join(bitmaps[i] for i in own), np.uint64).reshape(-1, wide)

            def linked(i: int, others: np.ndarray) -> np.ndarray:
                near = threshold.least(np.maximum(size[i], size[others])) <= np.minimum(size[i], size[others])
                near &= (size[others] <= largest[i]) & (size[i] <= largest[others])
                for wide, kind in maps.items():
                    same = np.flatnonzero(near & (width[others] == wide))
                    if len(same):
                        common = min(wide, int(width[i]))
                        one = fold(maps[int(width[i])][row[i]][None], common)
                        differ = np.bitwise_count(fold(kind[row[others[same]]], common) ^ one).sum(axis=1, dtype=np.int64)
                        near[same] = differ <= threshold.apart(size[i], size[others[same]])
                return near

            found.update((ids[a], ids[b]) for a, b in grow(len(ids), linked))
            if len(found) > 100_000:
                yield links(found)
                found = set()
        if found:
            yield links(found)

    return run


def links(found: Iterable[tuple[int, int]]) -> pa.RecordBatch:
    a, b = zip(*found)
    return pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def compare_sets(threshold: Threshold):
    """True links that hold each candidate group together, from the sets themselves."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups(batches, ["root", "left", "right"]):
            if table.num_rows < 2:
                continue
            ids = table["doc_id"].to_pylist()
            sets = [np.frombuffer(s, np.uint64) for s in table["ngrams"].to_pylist()]
            size = np.array([len(s) for s in sets])
            _, element = np.unique(np.concatenate(sets), return_inverse=True)
            first = np.cumsum(size) - size
            mark = np.zeros(int(element.max()) + 1, dtype=bool)

            def linked(i: int, others: np.ndarray) -> np.ndarray:
                own = element[first[i] : first[i] + size[i]]
                mark[own] = True
                length = size[others]
                at = np.repeat(first[others] - (np.cumsum(length) - length), length) + np.arange(length.sum())
                common = np.add.reduceat(mark[element[at]], np.cumsum(length) - length, dtype=np.int64)
                mark[own] = False
                return 100 * common >= threshold.percent * (size[i] + length - common)

            found = [(ids[a], ids[b]) for a, b in grow(len(ids), linked)]
            if found:
                yield links(found)

    return run


def list_entries(sets: DataFrame, threshold: Threshold) -> DataFrame:
    """The entries of the inverted lists that another one can link to by size and place.

    Each has the number of ``blocks`` of its list. All is counted within one n-gram, so that the
    entries are shuffled once; most n-grams are in a single set and drop out first.
    """
    percent = threshold.percent
    in_list, in_band = Window.partitionBy("ngram"), Window.partitionBy("ngram", "band")
    listed = sets.select("doc_id", "size", F.posexplode("listed").alias("place", "ngram"))
    listed = listed.withColumn("entries", F.count("*").over(in_list)).where("entries > 1").select(
        "doc_id", "size", "ngram", threshold.band(F.col("size")).alias("band"),
        F.expr(f"{100 + percent} * (size - place) div {percent} - size").alias("largest"),
        F.ceil(F.col("entries") / LIST_AT_ONCE).cast("int").alias("blocks"))
    own = F.struct("band", F.count("*").over(in_band).alias("count"), F.min("size").over(in_band).alias("from"),
                   F.max("size").over(in_band).alias("to"), F.max("largest").over(in_band).alias("reach"))
    partner = F.exists("bands", lambda other: (
        (F.abs(other["band"] - F.col("band")) <= 1) & ((other["band"] != F.col("band")) | (other["count"] > 1))
        & (other["from"] <= F.col("largest")) & (other["reach"] >= F.col("size")) & (100 * other["to"] >= percent * F.col("size"))))
    return listed.withColumn("own", own).withColumn("bands", F.collect_set("own").over(in_list)).where(partner).select(
        "doc_id", "ngram", "largest", "blocks")


def near_copies(spark: SparkSession, docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word n-gram sets have a Jaccard similarity of ``percent`` in a hundred or more.

    Returns ``doc_id``, ``n_shingles`` (size of the set) and ``component_id``,
    the smallest id reachable by links. A to Z count as lower case. A text of
    fewer than ``words`` words is one n-gram; one without words, or a missing
    one, links to nothing. So does a document without an id, whose
    ``component_id`` is null. Rows that share an id count as one document.
    """
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    threshold = Threshold(percent)
    texts = id_and_text(docs)
    sketches = written(spark, sketch(texts, words, threshold, frequent_ngrams(texts, words)), "sketches")
    one = ["set_a", "set_b"]
    parts_of_set = ["size", "listed", "subsets", "bitmap"]  # the same for all documents with that set
    sets = written(
        spark, sketches.where("size > 0 and doc_id is not null").groupBy(*one)
        .agg(F.min("doc_id").alias("doc_id"), *[F.first(c).alias(c) for c in parts_of_set]), "sets")

    # Light sets: all with a common subset link to the smallest one of them.
    subsets = sets.where(F.size("subsets") > 0).select("doc_id", "size", F.explode("subsets").alias("s"))
    subsets = subsets.select("doc_id", "size", "s.*")
    least = subsets.groupBy("key", "part").agg(F.min(F.struct("size", "doc_id")).alias("least"))
    needed = F.ceil(percent * (F.col("size") + F.col("least.size")) / (100 + percent))
    light = subsets.join(least, ["key", "part"]).where((F.col("part") >= needed) & (F.col("doc_id") != F.col("least.doc_id")))
    light = light.select(F.col("doc_id").alias("a"), F.col("least.doc_id").alias("b"))

    # Heavy sets: scan the lists.
    scanned = (
        list_entries(sets, threshold)
        .select("doc_id", "ngram", "largest", block_pairs("doc_id").alias("pair"))
        .select("doc_id", "ngram", "largest", "pair.*").join(sets.select("doc_id", "size", "bitmap"), "doc_id")
        .repartition(parts, "ngram", "left", "right").sortWithinPartitions("ngram", "left", "right", "doc_id")
        .mapInArrow(scan_lists(threshold), "a long, b long")
    )
    near = components(spark, scanned)
    near = near.union(near.select("root", "root").distinct())

    # Candidate groups too large for one task are compared block by block, each pair of blocks in its own.
    sized = near.join(sets.select(F.col("doc_id").alias("node"), "size"), "node")
    elements = F.sum("size")
    blocks = sized.groupBy("root").agg(F.ceil(F.greatest(
        elements / GROUP_ELEMENTS, 2 * F.sqrt(F.count("*") * elements / GROUP_STEPS))).cast("int").alias("blocks"))
    members = sized.join(blocks, "root").select(F.col("node").alias("doc_id"), "root", "blocks")
    members = written(spark, members, "members")  # its size decides whether the texts have to be shuffled

    def with_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            owner, value = ngram_sets(batch.column("text"), words)
            cuts = np.searchsorted(owner, np.arange(batch.num_rows + 1))
            rows = [value[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
            yield pa.record_batch([*[batch.column(c) for c in ("doc_id", "root", "blocks")], pa.array(rows, pa.binary())],
                                  ["doc_id", "root", "blocks", "ngrams"])

    heavy = (
        texts.join(members, "doc_id").select("doc_id", "text", "root", "blocks")
        .mapInArrow(with_sets, "doc_id long, root long, blocks int, ngrams binary")
        .withColumn("node", F.col("doc_id")).select("doc_id", "root", "ngrams", block_pairs("node").alias("pair"))
        .select("doc_id", "root", "ngrams", "pair.*")
        .repartition(parts, "root", "left", "right").sortWithinPartitions("root", "left", "right", "doc_id")
        .mapInArrow(compare_sets(threshold), "a long, b long")
    )
    linked = components(spark, heavy.union(light)).toDF("root", "component_id")
    groups_of = sets.select(*one, F.col("doc_id").alias("root")).join(linked, "root", "left").select(*one, F.coalesce("component_id", "root").alias("component_id"))
    return (
        sketches.select("doc_id", "size", *one).join(groups_of, one, "left")
        .select("doc_id", F.col("size").alias("n_shingles"),
                F.when(F.col("size") == 0, F.col("doc_id")).when(F.col("doc_id").isNotNull(), F.col("component_id"))
                .alias("component_id"))
    )


def trigram_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of every document by three-word shingles at a similarity of 0.9."""
    return near_copies(spark, documents(spark, folder), words=3, percent=90)
