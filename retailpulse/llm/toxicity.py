"""Toxicity from a factorization machine over hashed terms.

A linear model adds up words; a factorization machine also weighs each pair
of terms by the product of their learned vectors, so an insult next to the
mention of a group can count for more than the two apart. Terms are words and
their first letters, hashed. The terms that separate the labels best are kept,
so a long text isn't drowned in common words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailpulse.llm.learning import Adam, fold, labelled_sample, sigmoid
from retailpulse.llm.text import COUNTED_BYTES, documents, id_and_text, mix, steps, words_of

BUCKETS = 1 << 22
PREFIXES = (4, 5, 6)


def terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, term bucket) pairs in order, as two arrays."""
    found = []
    for seed, letters in enumerate((None, *PREFIXES)):
        words = words_of(texts, fold_case=True, letters=letters)
        owner = np.repeat(np.arange(len(texts)), np.diff(words.first))
        bucket = (mix(words.hashes + np.uint64(seed)) % np.uint64(BUCKETS)).astype(np.int64)
        found.append(np.unique(owner * BUCKETS + bucket))
    keys = np.unique(np.concatenate(found))
    return keys // BUCKETS, keys % BUCKETS


def count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many positive and other texts of each step hold each term."""
    for batch in steps(batches, COUNTED_BYTES):
        owner, bucket = terms(batch.column("text"))
        label = batch.column("label").to_numpy()[owner]
        term, place = np.unique(bucket, return_inverse=True)
        yes = np.bincount(place, weights=label, minlength=len(term)).astype(np.int64)
        total = np.bincount(place, minlength=len(term))
        yield pa.record_batch([pa.array(term), pa.array(yes), pa.array(total - yes)], ["term", "yes", "no"])


@dataclass(frozen=True)
class FactorizationMachine:
    """Kept terms in order with their weights and vectors."""

    kept: np.ndarray
    params: dict[str, np.ndarray]

    def active(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(text, kept term) pairs."""
        owner, bucket = terms(texts)
        if not len(self.kept):
            return owner[:0], bucket[:0]
        place = np.minimum(np.searchsorted(self.kept, bucket), len(self.kept) - 1)
        hit = self.kept[place] == bucket
        return owner[hit], place[hit]

    def raw(self, owner: np.ndarray, term: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores before the logistic function, and each text's summed vectors."""
        p = self.params
        summed = np.zeros((count, p["vectors"].shape[1]))
        np.add.at(summed, owner, p["vectors"][term])
        own = np.bincount(owner, weights=(p["vectors"] ** 2).sum(axis=1)[term], minlength=count)
        linear = np.bincount(owner, weights=p["weights"][term], minlength=count)
        return p["bias"] + linear + ((summed**2).sum(axis=1) - own) / 2, summed


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", sample_rows: int = 12000, kept_terms: int = 1024,
        least_deviation: float = 4.0, factors: int = 4, rounds: int = 200) -> FactorizationMachine:
    """Train on at most ``sample_rows`` labelled documents and ``kept_terms`` terms.

    Terms are ranked by how many standard deviations their counts in positive
    texts lie above or below chance; those under ``least_deviation`` are left
    out, as rare words of single texts would be learned by heart. Without
    labelled rows every score is 0.5.
    """
    sample = labelled_sample(id_and_text(docs), labels, label, sample_rows)
    sizes = dict(sample.groupBy("label").count().collect())
    yes, no = sizes.get(1, 0), sizes.get(0, 0)
    expected = (F.col("yes") + F.col("no")) * (yes / max(1, yes + no))
    ranked = (
        sample.mapInArrow(count_terms, "term long, yes long, no long")
        .groupBy("term").agg(F.sum("yes").alias("yes"), F.sum("no").alias("no"))
        .withColumn("deviation", F.abs(F.col("yes") - expected) / F.sqrt(expected + 0.5))
        .where(F.col("deviation") >= least_deviation)
        .orderBy(F.desc("deviation"), "term").limit(kept_terms)
    )
    kept = np.array(sorted(r.term for r in ranked.collect()), dtype=np.int64)
    rng = np.random.default_rng(11)
    params = {"weights": np.zeros(len(kept)), "vectors": rng.normal(0, 0.05, (len(kept), factors)),
              "bias": np.zeros(1)}
    model = FactorizationMachine(kept, params)
    if not yes + no:
        return model

    def active(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            owner, term = model.active(batch.column("text"))
            rows = np.split(term, np.searchsorted(owner, np.arange(1, batch.num_rows)))
            yield pa.record_batch([batch.column("label"), pa.array(rows, pa.list_(pa.int64()))], ["label", "terms"])

    rows = sample.mapInArrow(active, "label int, terms array<long>").collect()
    y = np.array([r.label for r in rows], dtype=np.float64)
    owner = np.repeat(np.arange(len(rows)), [len(r.terms) for r in rows])
    term = np.array([t for r in rows for t in r.terms], dtype=np.int64)
    params["bias"][:] = np.log((yes + 1) / (no + 1))
    optimizer = Adam(params, 0.05)
    for _ in range(rounds):
        raw, summed = model.raw(owner, term, len(rows))
        error = (sigmoid(raw) - y) / len(rows)
        vectors = np.zeros_like(params["vectors"])
        np.add.at(vectors, term, error[owner, None] * (summed[owner] - params["vectors"][term]))
        weights = np.bincount(term, weights=error[owner], minlength=len(kept))
        optimizer.update({"weights": weights + 1e-4 * params["weights"], "vectors": vectors + 1e-4 * params["vectors"],
                          "bias": np.array([error.sum()])})
    return model


def score(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """``doc_id`` and ``score``, 0 to 1, of every text; a missing text scores as an empty one."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            raw, _ = model.raw(*model.active(batch.column("text")), batch.num_rows)
            yield pa.record_batch([batch.column("doc_id"), pa.array(sigmoid(raw))], ["doc_id", "score"])

    return id_and_text(docs).mapInArrow(run, "doc_id long, score double")


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from two of three folds of the labels."""
    docs = documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held_out = fold(3) == 1
    model = fit(docs, labels.where(~held_out))
    return score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
