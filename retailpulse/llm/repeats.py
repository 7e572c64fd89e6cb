"""Removing passages that earlier documents already hold.

A passage of :data:`WINDOW` words repeats if another document has the same
words in a row; in the suffix tree of the corpus, that is an inner node
:data:`WINDOW` words deep. No machine can hold that tree, so it is built in
subtrees. Each one takes the passages that share a prefix of the tree's paths
and is small enough for one task:

1. Every passage is filed under the rarest-looking (least hashed) run of
   :data:`PREFIX` words in it. Neighbouring passages mostly share that run, so
   a document has one entry for several passages. An entry found in a single
   document can't lead to a repeat and is dropped. The passages of a
   very frequent prefix are dealt to several subtrees by their nodes.
2. The passages of the remaining entries go to their subtree, in the order of
   their documents. A node that an earlier document has reached marks a repeat.
3. Marked passages return to their documents, whose words they cover are cut.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailpulse.llm.text import documents, id_and_text, mix, steps, words_of

WINDOW = 13
PREFIX = 4
NODES_AT_ONCE = 1 << 18  # in a subtree, about; a task keeps them all


def entries(texts: pa.Array, window: int) -> tuple[np.ndarray, ...]:
    """Runs of passages filed under one prefix: text, first passage in it, passages, prefix; and all nodes.

    The last array has the node (hash of all its words) of each passage, run after run.
    """
    words = words_of(texts)
    nodes, whole = words.ngrams(window, seed=3)
    prefix, _ = words.ngrams(PREFIX, seed=4)
    least = prefix.copy()
    for shift in range(1, window - PREFIX + 1):
        np.minimum(least[:-shift], prefix[shift:], out=least[:-shift])
    at = np.flatnonzero(whole)
    owner = np.repeat(np.arange(len(texts)), np.diff(words.first))[at]
    least = least[at]
    new = np.ones(len(at), dtype=bool)
    new[1:] = (least[1:] != least[:-1]) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(new)
    return owner[first], (at - words.first[owner])[first], np.diff(np.append(first, len(at))), least[first], nodes[at]


def file_passages(window: int):
    """The distinct prefixes of each document, with the number of nodes first seen there.

    Copies within a step count once, so the sum over all documents is no less than a prefix's nodes.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            owner, _, count, prefix, nodes = entries(batch.column("text"), window)
            unseen = np.zeros(len(nodes) + 1, dtype=np.int64)
            unseen[np.unique(nodes, return_index=True)[1] + 1] = 1
            ends = np.cumsum(count)
            count = np.cumsum(unseen)[ends] - np.cumsum(unseen)[ends - count]
            order = np.lexsort((prefix, owner))
            owner, prefix = owner[order], prefix[order]
            before = np.concatenate([[0], np.cumsum(count[order])])
            new = np.ones(len(owner), dtype=bool)
            new[1:] = (owner[1:] != owner[:-1]) | (prefix[1:] != prefix[:-1])
            unseen = np.diff(before[np.append(np.flatnonzero(new), len(new))])
            yield pa.record_batch([pa.array(prefix[new].view(np.int64)), batch.column("doc_id").take(pa.array(owner[new])),
                                   pa.array(unseen)], ["prefix", "doc_id", "nodes"])

    return run


def send_passages(window: int):
    """The passages of each document that are filed under one of its ``shared`` prefixes.

    Where a prefix has several ``subtrees``, each passage goes to the one that its node picks.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            owner, first, count, prefix, nodes = entries(batch.column("text"), window)
            shared = batch.column("shared")
            wanted, subtrees = (field.to_numpy() for field in shared.flatten().flatten())
            holder = np.repeat(np.arange(batch.num_rows), shared.value_lengths().to_numpy())
            scatter = np.uint64(0x9E3779B97F4A7C15)
            known = mix(wanted.view(np.uint64) + holder.astype(np.uint64) * scatter)
            order = np.argsort(known)
            own = mix(prefix + owner.astype(np.uint64) * scatter)
            at = order[np.minimum(np.searchsorted(known, own, sorter=order), len(known) - 1)]
            keep = known[at] == own
            if not keep.any():
                continue
            nodes = nodes[np.repeat(keep, count)]
            owner, first, count, prefix, subtrees = owner[keep], first[keep], count[keep], prefix[keep], subtrees[at][keep]
            if (subtrees > 1).any():
                run = np.repeat(np.arange(len(count)), count)
                within = np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count)
                begins = np.flatnonzero((within == 0) | (subtrees[run] > 1))
                run = run[begins]
                picked = nodes[begins] % subtrees[run].astype(np.uint64)
                prefix = np.where(picked > 0, mix(prefix[run] ^ mix(picked)), prefix[run])
                owner, first, count = owner[run], first[run] + within[begins], np.diff(np.append(begins, len(nodes)))
            offsets = np.concatenate([[0], np.cumsum(8 * count)]).astype(np.int32)
            rows = pa.array(owner)
            yield pa.record_batch([
                pa.array(prefix.view(np.int64)), batch.column("doc_id").take(rows), batch.column("variant").take(rows),
                pa.array(first.astype(np.int32)),
                pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(nodes)]),
            ], ["prefix", "doc_id", "variant", "first", "nodes"])

    return run


def mark_repeats(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Grow the subtrees, one after the other, and report passages whose node an earlier document has.

    Rows come in the order of prefix and document. Of the subtree that a batch
    breaks off in, its nodes and their first documents are kept for the next.
    """
    open_prefix, open_nodes, open_docs = None, np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for batch in batches:
        if not batch.num_rows:
            continue
        prefix = batch.column("prefix").to_numpy()
        data = batch.column("nodes")
        nodes = np.frombuffer(b"".join(data.to_pylist()), np.uint64)
        count = np.diff(np.frombuffer(data.buffers()[1], np.int32)[data.offset : data.offset + len(data) + 1]) // 8
        row = np.repeat(np.arange(len(prefix)), count)
        if prefix[0] != open_prefix:
            open_nodes, open_docs = open_nodes[:0], open_docs[:0]
        before = len(open_nodes)
        docs = np.concatenate([open_docs, batch.column("doc_id").to_numpy()[row]])
        paths = np.concatenate([np.full(before, prefix[0]), prefix[row]]).view(np.uint64)
        nodes = np.concatenate([open_nodes, nodes])
        _, earliest, place = np.unique(mix(nodes ^ mix(paths)), return_index=True, return_inverse=True)
        repeated = (docs > docs[earliest][place])[before:]

        open_prefix = prefix[-1]
        still = earliest[paths[earliest] == paths[-1]]
        open_nodes, open_docs = nodes[still], docs[still]

        within = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        begins = repeated.copy()
        begins[1:] &= ~(repeated[:-1] & (row[1:] == row[:-1]))
        start = np.flatnonzero(begins)
        if len(start):
            length = np.add.reduceat(repeated.astype(np.int32), start)
            rows = pa.array(row[start])
            yield pa.record_batch([
                batch.column("doc_id").take(rows), batch.column("variant").take(rows),
                pa.array((batch.column("first").to_numpy()[row[start]] + within[start]).astype(np.int32)),
                pa.array(length.astype(np.int32)),
            ], ["doc_id", "variant", "first", "passages"])


def cut_repeats(window: int):
    """Take the words that marked passages cover out of each text."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            texts, counts, removed = [], [], []
            marked = batch.column("marked")
            marks = np.cumsum([0, *pc.fill_null(marked.value_lengths(), 0).to_pylist()])
            variants, firsts, passages = (field.to_numpy() for field in marked.flatten().flatten())
            variant = batch.column("variant").to_pylist()
            for row, text in enumerate(batch.column("text").to_pylist()):
                words = text.encode().split()
                covered = np.zeros(len(words) + 1, dtype=np.int32)
                own = marks[row] + np.flatnonzero(variants[marks[row] : marks[row + 1]] == variant[row])
                np.add.at(covered, firsts[own], 1)
                np.add.at(covered, firsts[own] + passages[own] + window - 1, -1)
                keep = np.cumsum(covered[:-1]) == 0
                counts.append(len(words))
                removed.append(len(words) - int(keep.sum()))
                texts.append(b" ".join(compress(words, keep.tolist())).decode() if removed[-1] else text)
            yield pa.record_batch([batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(counts, pa.int64()),
                                   pa.array(removed, pa.int64()), batch.column("other")],
                                  ["doc_id", "text", "n_words", "n_removed", "other"])

    return run


def remove_repeats(spark: SparkSession, docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Cut each word covered by ``window`` words in a row that also occur in a document with a smaller id.

    Returns ``doc_id``, ``text``, ``n_words`` (before the cut), ``n_removed``
    and ``other``, a struct of the table's other columns. A text that loses
    words has the rest joined by one space; any other stays as it is. Passages
    are judged on the input, not on what is left of it. A missing text is an
    empty one. A document without an id has no place in the order: it keeps
    all its words, and others keep theirs beside it. Rows that share an id
    leave each other alone.
    """
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")] or [F.lit(None).cast("int").alias("none")]
    read = [F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
            F.struct(*rest).alias("other")]
    # Steps 2 and 3 read the texts from the same exchange, which holds the columns as they are stored.
    dealt = docs.where("doc_id is not null").repartition(parts, "doc_id").select(*read)
    dealt = dealt.withColumn("variant", F.xxhash64("text"))

    everywhere = Window.partitionBy("prefix")
    shared = (
        id_and_text(docs).where("doc_id is not null")
        .mapInArrow(file_passages(window), "prefix long, doc_id long, nodes long")
        .withColumns({"least": F.min("doc_id").over(everywhere), "most": F.max("doc_id").over(everywhere),
                      "subtrees": F.ceil(F.sum("nodes").over(everywhere) / NODES_AT_ONCE)})
        .where("least < most")
        .groupBy("doc_id").agg(F.collect_list(F.struct("prefix", "subtrees")).alias("shared"))
    )
    marked = (
        dealt.join(shared, "doc_id")
        .mapInArrow(send_passages(window), "prefix long, doc_id long, variant long, first int, nodes binary")
        .repartition(parts, "prefix").sortWithinPartitions("prefix", "doc_id")
        .mapInArrow(mark_repeats, "doc_id long, variant long, first int, passages int")
        .groupBy("doc_id").agg(F.collect_list(F.struct("variant", "first", "passages")).alias("marked"))
    )
    alone = docs.where("doc_id is null").select(*read).withColumns({
        "variant": F.lit(0).cast("long"), "marked": F.lit(None).cast("array<struct<variant:long,first:int,passages:int>>")})
    result = f"doc_id long, text string, n_words long, n_removed long, other {dealt.schema['other'].dataType.simpleString()}"
    return dealt.join(marked, "doc_id", "left").unionByName(alone).mapInArrow(cut_repeats(window), result)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document loses to repeated passages, and a checksum of those it keeps."""
    kept = F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    return remove_repeats(spark, documents(spark, folder).select("doc_id", "text")).select(
        "doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))
