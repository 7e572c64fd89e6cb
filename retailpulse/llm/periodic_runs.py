"""Stretches of a text that repeat a few words over and over.

A run is a stretch of words with a smallest period (words so far apart are
identical) that goes on for several periods and can't be extended. Menus,
stuck generators and copied table rows look like this.

Runs are found by uniting suffixes, as Kruskal's algorithm unites the nodes of
a graph. The suffixes of a document are sorted, and neighbours in that order
are linked by the number of words that they share from the start. Going from
the longest such link to the shortest, the positions of linked suffixes are
united into ordered sets. When a union makes two positions neighbours in their
set and they share at least the words between them, the stretch from the first
one on repeats with their distance, and with no smaller one.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailpulse.llm.text import Words, id_and_text, mix, steps, words_of

RUN = "struct<start:long,length:long,period:long>"


def suffix_links(words: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbours in the sorted order of all suffixes that share ``least`` words or more, and how many they share."""
    n = len(words)
    ranks = [np.unique(words, return_inverse=True)[1].astype(np.int32)]  # by the first 1, 2, 4, ... words
    while ranks[-1].max() < n - 1:
        span = 1 << (len(ranks) - 1)
        pairs = (ranks[-1].astype(np.int64) + 1) * (n + 1)
        pairs[: n - span] += ranks[-1][span:] + 1
        ranks.append(np.unique(pairs, return_inverse=True)[1].astype(np.int32))
    order = np.argsort(ranks[-1])
    one, other = order[:-1], order[1:]
    shared = np.zeros(n - 1, dtype=np.int64)
    for level in range(len(ranks) - 2, -1, -1):
        a, b = one + shared, other + shared
        inside = np.maximum(a, b) < n
        same = inside.copy()
        same[inside] = ranks[level][a[inside]] == ranks[level][b[inside]]
        shared[same] += 1 << level
    keep = shared >= least
    return one[keep], other[keep], shared[keep]


def seeds(one: np.ndarray, other: np.ndarray, shared: np.ndarray, times: int) -> np.ndarray:
    """Unite linked positions, longest links first; report new neighbours no further apart than the link allows.

    Returns rows of position, next position and shared words.
    """
    order = np.argsort(-shared, kind="stable")
    members: dict[int, list[int]] = {}  # the ordered set that each position is in
    found = []
    for a, b, link in zip(one[order].tolist(), other[order].tolist(), shared[order].tolist()):
        large, small = members.get(a) or [a], members.get(b) or [b]
        if len(large) < len(small):
            large, small = small, large
        reach = link // (times - 1)
        last = len(small) - 1
        for k, x in enumerate(small):
            at = bisect(large, x)
            if at and x - large[at - 1] <= reach and (k == 0 or small[k - 1] < large[at - 1]):
                found.append((large[at - 1], x, link))
            if at < len(large) and large[at] - x <= reach and (k == last or small[k + 1] > large[at]):
                found.append((x, large[at], link))
        if len(small) > 64:
            large.extend(small)
            large.sort()
        else:
            for x in small:
                insort(large, x)
        for x in small:
            members[x] = large
        members[a] = members[b] = large
    return np.array(found, dtype=np.int64).reshape(-1, 3)


def runs_of(words: Words, times: int, least: int) -> tuple[np.ndarray, ...]:
    """Document, start, length and period of every run, in the order of document, start and period."""
    # A run shares all but its first period with itself. Only documents that hold so many words twice can have one.
    link = min(max(least - period, (times - 1) * period) for period in range(1, least + 1))
    owner = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    own = words.hashes ^ mix(owner.astype(np.uint64) + np.uint64(1))  # no word is equal to one of another document
    grams, whole = Words(own, words.first).ngrams(link)
    at = np.flatnonzero(whole)
    order = np.argsort(grams[at])
    ordered = grams[at][order]
    twice = np.zeros(len(words.first), dtype=bool)
    twice[owner[at[order[1:]]][ordered[1:] == ordered[:-1]]] = True
    places = np.flatnonzero(twice[owner])
    if not len(places):
        return (np.zeros(0, np.int64),) * 4
    own = own[places]
    start, following, shared = seeds(*suffix_links(own, link), times).T
    period = following - start
    length = period + shared
    begins = (length >= least) & ((start == 0) | (own[start - 1] != own[following - 1]))
    start, length, period = places[start[begins]], length[begins], period[begins]
    order = np.lexsort((period, start))
    start, length, period = start[order], length[order], period[order]
    return owner[start], start - words.first[owner[start]], length, period


def collapse(times: int, least: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            words = words_of(batch.column("text"))
            owner, start, length, period = runs_of(words, times, least)
            texts = batch.column("text")
            if len(owner):
                texts = texts.to_pylist()
                firsts = np.searchsorted(owner, np.arange(batch.num_rows + 1))
                for row in np.unique(owner).tolist():
                    own = slice(firsts[row], firsts[row + 1])
                    parts = texts[row].encode().split()
                    covered = np.zeros(len(parts) + 1, dtype=np.int32)
                    np.add.at(covered, start[own] + period[own], 1)
                    np.add.at(covered, start[own] + length[own], -1)
                    texts[row] = b" ".join(compress(parts, (np.cumsum(covered[:-1]) == 0).tolist())).decode()
                texts = pa.array(texts, pa.string())
            ends = np.searchsorted(owner, np.arange(batch.num_rows + 1)).astype(np.int32)
            runs = pa.StructArray.from_arrays([pa.array(v) for v in (start, length, period)], ["start", "length", "period"])
            yield pa.record_batch([batch.column("doc_id"), texts, pa.ListArray.from_arrays(pa.array(ends), runs)],
                                  ["doc_id", "text", "runs"])

    return run


def periodic_runs(docs: DataFrame, times: int = 4, least: int = 6) -> DataFrame:
    """Find every run of at least ``times`` periods (2 or more) and ``least`` words, and cut its repetitions.

    Returns for each row ``doc_id``, ``text`` and ``runs``: start (number of
    the first word, from 0), length and period in words, by start, then
    period. Of each run only the first period stays. A text that loses words
    has the rest joined by one space; any other stays as it is. A missing text
    is an empty one and has no runs. Rows are judged one by one, so repeated
    rows and missing ids need no rule. A document is held by one task.
    """
    return id_and_text(docs).mapInArrow(collapse(times, least), f"doc_id long, text string, runs array<{RUN}>")


def run_report(docs: DataFrame) -> DataFrame:
    """Runs per document, the longest one (ties: first start, then period), and checksums of runs and remaining words."""
    found = periodic_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    ended = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise("")
    words = F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(ended, 256).alias("runs_sha256"),
        F.sha2(words, 256).alias("collapsed_sha256"),
    )
