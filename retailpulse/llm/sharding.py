"""Cutting documents into shards of equal bytes by histogram sort.

Documents are ordered by a key made of a hash of the text and a hash of the
id, so copies of a text stay side by side while even a very large group of
them can be cut. The places to cut are found without sorting: each round
counts the exact bytes below a set of probe keys over all partitions, then
probes again only where a cut still isn't settled. Once every cut is within
tolerance, the documents move to their shards in a single exchange. All of it
is built-in Spark functions.
"""

from __future__ import annotations

from bisect import bisect_right

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailpulse.llm.text import documents

PROBE_BITS = 8
KEY_BITS = 62
ROW_BYTES = 16


def with_key(docs: DataFrame) -> DataFrame:
    """Add ``size`` (text bytes and :data:`ROW_BYTES`) and the sort key, a number of :data:`KEY_BITS` bits."""
    half = KEY_BITS // 2
    high = F.shiftrightunsigned(F.xxhash64(F.coalesce("text", F.lit(""))), 64 - half)
    low = F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - half)
    return docs.withColumns({
        "size": F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_BYTES,
        "_key": F.shiftleft(high, half).bitwiseOR(low),
    })


def find_splitters(keyed: DataFrame, shards: int, tolerance: float = 0.001) -> list[int]:
    """The keys at which shards 1, 2, ... begin, so that shards are equal in bytes.

    ``tolerance`` is the part of a shard's fair size by which a cut may miss.
    Each round returns at most 2**PROBE_BITS counts for each open cut to the
    driver, whatever the size of the table.
    """
    total = keyed.agg(F.sum("size")).first()[0] or 0
    goals = [total * k / shards for k in range(1, shards)]
    slack = tolerance * total / shards
    # Each cut lies in a range of keys: (first key, bytes below it). All start with the whole range.
    ranges = [(0, 0)] * len(goals)
    settled: dict[int, int] = {}
    bits = KEY_BITS
    while len(settled) < len(goals):
        open_ranges = sorted({ranges[i][0] for i in range(len(goals)) if i not in settled})
        step = min(PROBE_BITS, bits)
        inside = keyed if bits == KEY_BITS else keyed.where(
            F.shiftright("_key", bits).isin([first >> bits for first in open_ranges]))
        bits -= step
        counts = inside.groupBy(F.shiftright("_key", bits).alias("probe")).agg(F.sum("size").alias("size")).collect()
        found: dict[int, list[tuple[int, int]]] = {}
        for row in sorted(counts):
            found.setdefault(row.probe >> step, []).append((row.probe << bits, row["size"]))
        for i, goal in enumerate(goals):
            if i in settled:
                continue
            first, below = ranges[i]
            edges = [(first, below)]
            for key, size in found.get(first >> (bits + step), []):
                edges[-1] = (key, edges[-1][1])
                edges.append((key + (1 << bits), edges[-1][1] + size))
            at = max(0, min(bisect_right([bytes_ for _, bytes_ in edges], goal) - 1, len(edges) - 1))
            near = min(edges[at : at + 2], key=lambda edge: abs(edge[1] - goal))
            if abs(near[1] - goal) <= slack or bits == 0:
                settled[i] = near[0]
            else:
                ranges[i] = edges[at]
    return [settled[i] for i in range(len(goals))]


def shard_by_bytes(docs: DataFrame, shards: int = 40, tolerance: float = 0.001, blocks: int = 64) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` (place in the shard, from 0) to the documents.

    Shards are equal in bytes up to ``tolerance`` and one document. A missing
    text counts no bytes of its own. Columns of those names are replaced.
    ``blocks`` is how many tasks share the work of one shard; the hash of the
    id deals the rows to them, so copies of one text don't meet in one task.
    """
    keyed = with_key(docs.drop("shard", "slot", "size"))
    splitters = find_splitters(keyed.select("size", "_key"), shards, tolerance)
    shard = F.lit(0)
    for splitter in splitters:
        shard = shard + (F.col("_key") >= splitter).cast("int")
    # A shard's rows are numbered block by block, inside a block in the order of the keys.
    block = F.pmod(F.col("_key"), F.lit(blocks)).cast("int")
    placed = keyed.withColumns({"shard": shard, "_block": block})
    earlier = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = placed.groupBy("shard", "_block").count().select(
        "shard", "_block", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("shard", "_block").orderBy("_key", "doc_id")
    return (
        placed.withColumn("_place", F.row_number().over(inside))
        .join(F.broadcast(before), ["shard", "_block"])
        .withColumn("slot", F.col("_before") + F.col("_place") - 1)
        .drop("_key", "_block", "_before", "_place")
    )


def byte_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and place of every document, in 40 shards of equal bytes."""
    return shard_by_bytes(documents(spark, folder)).select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("bytes").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
