"""Token ids stored as wavelet matrices: compressed files that answer queries.

A wavelet matrix keeps a token sequence as bit planes, from the highest bit of
the ids to the lowest; each plane lists the tokens after sorting them, stably,
by the bits of the planes before it. With a count of set bits every
:data:`RANK_BITS` bits, one shard tells which token stands at a place, how
often a token occurs in a range, and where its k-th occurrence lies, without
being unpacked.

A shard is one row in a Parquet file of its own, written through Spark, so it
can lie in any store and a lost task leaves no half-written file.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailpulse.llm.running import written
from retailpulse.llm.text import documents, id_and_text, steps
from retailpulse.llm.tokens import default_tokenizer, encoder

RANK_BITS = 512
SHARD_TOKENS = 1 << 20
SHARD_SCHEMA = ("part int, shard int, before long, n_tokens long, zeros array<long>, planes array<binary>, ranks array<binary>, "
                "doc_ids array<long>, doc_tokens array<long>")


@dataclass(frozen=True)
class WaveletMatrix:
    """A token sequence of length ``size``; ``zeros`` counts each plane's clear bits."""

    size: int
    zeros: list[int]
    planes: list[bytes]
    ranks: list[bytes]

    @classmethod
    def build(cls, tokens: np.ndarray) -> WaveletMatrix:
        width = max(1, int(tokens.max()).bit_length()) if len(tokens) else 1
        tokens = tokens.astype(np.uint16 if width <= 16 else np.uint32)
        zeros, planes, ranks = [], [], []
        for level in range(width - 1, -1, -1):
            bits = tokens & tokens.dtype.type(1 << level) != 0
            zeros.append(int(len(bits) - bits.sum()))
            packed = np.packbits(bits)
            planes.append(packed.tobytes())
            blocks = np.zeros((-(-len(bits) // RANK_BITS), RANK_BITS // 8), np.uint8)
            blocks.reshape(-1)[: len(packed)] = packed
            sums = np.bitwise_count(blocks.view(np.uint64)).sum(axis=1, dtype=np.int64)
            ranks.append(np.concatenate([[0], np.cumsum(sums)]).astype("<u4").tobytes())
            tokens = np.concatenate([np.compress(~bits, tokens), np.compress(bits, tokens)])
        return cls(len(tokens), zeros, planes, ranks)

    @cached_property
    def counts(self) -> list[np.ndarray]:
        return [np.frombuffer(r, "<u4") for r in self.ranks]

    def ones(self, plane: int, end: int) -> int:
        """Set bits among the first ``end`` of a plane."""
        block, rest = divmod(end, RANK_BITS)
        first = block * RANK_BITS // 8
        bits = int.from_bytes(self.planes[plane][first : first + (rest + 7) // 8], "big") >> (-rest % 8)
        return int(self.counts[plane][block]) + bits.bit_count()

    def down(self, plane: int, place: int, bit: int) -> int:
        """The place in the next plane that ``place`` of this plane leads to, on the side of ``bit``."""
        ones = self.ones(plane, place)
        return self.zeros[plane] + ones if bit else place - ones

    def access(self, place: int) -> int:
        """The token at ``place``."""
        if not 0 <= place < self.size:
            raise IndexError(place)
        token = 0
        for plane, bits in enumerate(self.planes):
            bit = bits[place // 8] >> (7 - place % 8) & 1
            token, place = 2 * token + bit, self.down(plane, place, bit)
        return token

    def span(self, token: int, first: int, last: int) -> tuple[int, int]:
        """Where the occurrences of ``token`` in ``first:last`` lie below the last plane."""
        width = len(self.planes)
        if token >> width:
            return 0, 0
        for plane in range(width):
            bit = token >> (width - 1 - plane) & 1
            first, last = self.down(plane, first, bit), self.down(plane, last, bit)
        return first, last

    def count(self, token: int, first: int = 0, last: int | None = None) -> int:
        """How often ``token`` occurs in ``first:last``."""
        low, high = self.span(token, first, self.size if last is None else last)
        return high - low

    def locate(self, token: int, k: int) -> int:
        """The place of the ``k``-th occurrence of ``token``, counted from 0."""
        low, high = self.span(token, 0, self.size)
        if not 0 <= k < high - low:
            raise IndexError(k)
        place = low + k
        for plane in range(len(self.planes) - 1, -1, -1):
            bit = place >= self.zeros[plane]
            wanted = place - self.zeros[plane] if bit else place
            first, last = 0, self.size  # the first place with `wanted` such bits before it, and one there
            while last - first > 1:
                middle = (first + last) // 2
                ones = self.ones(plane, middle)
                if (ones if bit else middle - ones) <= wanted:
                    first = middle
                else:
                    last = middle
            place = first
        return place

    def tokens(self) -> np.ndarray:
        """The whole sequence, rebuilt from the lowest plane up."""
        out = np.zeros(self.size, dtype=np.uint32)
        for plane in range(len(self.planes) - 1, -1, -1):
            bits = np.unpackbits(np.frombuffer(self.planes[plane], np.uint8), count=self.size).view(bool)
            above = np.empty_like(out)
            # Places are found first, which takes a third of the time of writing through a mask.
            above[np.flatnonzero(~bits)] = out[: self.zeros[plane]]
            above[np.flatnonzero(bits)] = out[self.zeros[plane] :] | np.uint32(1 << (len(self.planes) - 1 - plane))
            out = above
        return out


def write_shards(spark: SparkSession, docs: DataFrame, tokenizer: str, end_id: int = 0,
                 shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Write all documents in ascending ``doc_id`` order and return the written shards.

    Each document is its ids and ``end_id``; a missing text is empty, and
    documents without an id come first. A shard ends with the document that
    brings it to ``shard_tokens``. ``part`` (the writing task) and ``shard``
    order the shards; ``before`` counts the part's tokens in earlier shards.
    """
    with open(tokenizer, encoding="utf-8") as file:
        content = file.read()
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, shard = encoder(content).encode, TaskContext.get().partitionId(), 0
        before = 0
        ids: list[bytes] = []
        doc_ids: list[int | None] = []
        held = 0

        def row() -> pa.RecordBatch:
            matrix = WaveletMatrix.build(np.frombuffer(b"".join(ids), "<u4"))
            values = (part, shard, before, matrix.size, matrix.zeros, matrix.planes, matrix.ranks, doc_ids,
                      [len(found) // 4 for found in ids])
            kinds = (pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.binary()),
                     pa.list_(pa.binary()), pa.list_(pa.int64()), pa.list_(pa.int64()))
            names = ["part", "shard", "before", "n_tokens", "zeros", "planes", "ranks", "doc_ids", "doc_tokens"]
            return pa.record_batch([pa.array([v], k) for v, k in zip(values, kinds)], names)

        for batch in steps(batches):
            for doc_id, found in zip(batch.column("doc_id").to_pylist(), encode(batch.column("text"))):
                ids.append(found + end)
                doc_ids.append(doc_id)
                held += len(found) // 4 + 1
                if held >= shard_tokens:
                    yield row()
                    ids, doc_ids, held, shard, before = [], [], 0, shard + 1, before + held
        if ids:
            yield row()

    ordered = id_and_text(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return written(spark, ordered.mapInArrow(run, SHARD_SCHEMA), "wavelet", maxRecordsPerFile=1, compression="zstd")


def read_documents(shards: DataFrame) -> DataFrame:
    """The documents of written shards: ``doc_id``, ``start`` (ids before it), ``n_tokens`` and ``ids``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                raw = WaveletMatrix(row["n_tokens"], row["zeros"], row["planes"], row["ranks"]).tokens().tobytes()
                ends = np.cumsum(row["doc_tokens"])
                starts = ends - row["doc_tokens"]
                yield pa.record_batch([
                    pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["before"] + row["earlier"]),
                    pa.array(row["doc_tokens"], pa.int64()),
                    pa.array([raw[4 * a : 4 * b] for a, b in zip(starts, ends)], pa.binary()),
                ], ["doc_id", "start", "n_tokens", "ids"])

    # One total for each task that wrote shards, so the broadcast is as long as the table has partitions.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    parts = parts.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("earlier"))
    return shards.join(F.broadcast(parts), "part").mapInArrow(
        run, "doc_id long, start long, n_tokens long, ids binary")


def wavelet_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's ids to wavelet shards and report what reading them back gives."""
    shards = write_shards(spark, documents(spark, folder), default_tokenizer())
    return read_documents(shards).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
