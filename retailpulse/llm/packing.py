"""Packing documents into training sequences with a controlled mixture of sources.

Sources queue for places in the token stream by deficit round-robin. In every
round a source earns its share of one sequence and sends packets (a document,
or a part of a long one) as soon as what it has earned covers them; what is
left over carries on to the next round. A packet's round follows from the
tokens of its source before it, so running totals give the whole schedule at
once and deficits carry over sequences and partitions alike. The stream is
then cut into full sequences; only the last one needs padding.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailpulse.llm.running import running_total, written
from retailpulse.llm.text import documents, steps
from retailpulse.llm.tokens import default_tokenizer, encoder

SEQUENCE_TOKENS = 2048
PACKET_TOKENS = 512
TOKENS_SCHEMA = "row long, doc_id long, source string, doc_tokens long, ids binary"


def tokenize(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Each document's token ids and ``end_id``, compressed; a missing text is empty.

    ``row`` tells documents apart even where ``doc_id`` is missing or repeats.
    """
    with open(tokenizer, encoding="utf-8") as file:
        content = file.read()
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(content).encode
        for batch in steps(batches):
            ids = [found + end for found in encode(batch.column("text"))]
            yield pa.record_batch([
                batch.column("row"), batch.column("doc_id"), batch.column("source"),
                pa.array([len(found) // 4 for found in ids], pa.int64()),
                pa.array([pa.compress(found, "zstd", asbytes=True) for found in ids], pa.binary()),
            ], ["row", "doc_id", "source", "doc_tokens", "ids"])

    source = F.col("source").cast("string") if "source" in docs.columns else F.lit("")
    return docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(source, F.lit("")).alias("source"), F.coalesce("text", F.lit("")).alias("text"),
    ).mapInArrow(run, TOKENS_SCHEMA)


def schedule(lengths: DataFrame, shares: DataFrame | None = None, sequence_tokens: int = SEQUENCE_TOKENS,
             packet_tokens: int = PACKET_TOKENS) -> DataFrame:
    """Place every packet in the token stream.

    ``lengths`` has ``row``, ``source`` and ``doc_tokens``; ``shares`` has
    ``source`` and ``share``, the wanted part of each sequence. Without it, or
    for sources it leaves out, the share is the source's part of all tokens. A
    source that runs dry leaves its places to the others. Returns ``row``,
    ``start`` and ``length`` of each packet and ``place``, its first token's
    place in the stream.
    """
    rows, tokens = lengths.agg(F.count("*"), F.coalesce(F.sum("doc_tokens"), F.lit(0))).first()
    # Blocks and rows in a block both grow with the square root of the table.
    blocks = int(rows**0.5) + 1
    natural = lengths.groupBy("source").agg((F.sum("doc_tokens") / max(tokens, 1)).alias("natural"))
    if shares is None:
        shares = natural.withColumnRenamed("natural", "share")
    else:
        shares = natural.join(shares.where("share > 0"), "source", "left").select(
            "source", F.coalesce("share", "natural").alias("share"))
    # Documents of a source queue in a random order that repeats.
    queued = running_total(lengths.withColumn("lot", F.xxhash64("row")), "doc_tokens", "sent",
                           F.pmod("lot", F.lit(blocks)), ["lot", "row"], by=["source"])
    first = F.explode(F.sequence(F.lit(0).cast("long"), F.col("doc_tokens") - 1, F.lit(packet_tokens).cast("long")))
    packets = queued.join(shares, "source").select("row", "source", "share", "sent", "doc_tokens", first.alias("start"))
    packets = packets.withColumn("length", F.least(F.lit(packet_tokens), F.col("doc_tokens") - F.col("start")))
    served = packets.withColumn("sent", F.col("sent") + F.col("start")).withColumn(
        "round", F.ceil((F.col("sent") + F.col("length")) / (F.col("share") * sequence_tokens)))
    per_block = int((tokens / sequence_tokens) ** 0.5) + 1
    placed = running_total(served.select("row", "source", "sent", "start", "length", "round"), "length", "place",
                           F.floor(F.col("round") / per_block), ["round", "source", "sent"])
    return placed.select("row", "start", "length", "place")


def pack(spark: SparkSession, docs: DataFrame, tokenizer: str, end_id: int = 1, shares: DataFrame | None = None,
         sequence_tokens: int = SEQUENCE_TOKENS, packet_tokens: int = PACKET_TOKENS) -> DataFrame:
    """Pack all documents into sequences of ``sequence_tokens``; see the module's text.

    Returns one row per piece of a document: ``doc_id``, ``source``, ``start``
    (its first token in the document), ``length``, ``ids`` (unsigned 32-bit,
    little-endian), ``doc_tokens``, ``sequence_id`` and ``offset`` there.
    """
    tokens = written(spark, tokenize(docs, tokenizer, end_id), "tokens")
    packets = schedule(tokens.select("row", "source", "doc_tokens"), shares, sequence_tokens, packet_tokens)
    pieces = packets.groupBy("row").agg(F.collect_list(F.struct("start", "length", "place")).alias("packets"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                rows = []
                for doc in batch.slice(at, 200).to_pylist():
                    ids = pa.decompress(doc["ids"], 4 * doc["doc_tokens"], "zstd", asbytes=True)
                    for packet in doc["packets"]:
                        start, left, place = packet["start"], packet["length"], packet["place"]
                        while left:
                            offset = place % sequence_tokens
                            size = min(left, sequence_tokens - offset)
                            rows.append((doc["doc_id"], doc["source"], start, size, ids[4 * start : 4 * (start + size)],
                                         doc["doc_tokens"], place // sequence_tokens, offset))
                            start, left, place = start + size, left - size, place + size
                columns = zip(*rows)
                yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names)

    names = ["doc_id", "source", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    return tokens.join(pieces, "row").mapInArrow(
        cut, "doc_id long, source string, start long, length long, ids binary, doc_tokens long, sequence_id long, "
             "offset long")


def mixture_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its ids."""
    packed = pack(spark, documents(spark, folder), default_tokenizer())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset", "source")
