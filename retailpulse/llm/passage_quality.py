"""Document quality from attention over passages (multiple-instance learning).

Labels exist for documents, not for passages. Each text is cut into passages
of :data:`PASSAGE_WORDS` words; every passage is encoded, a gated attention
network learns how much each one counts, and the document's score comes from
the weighted mean of the encodings. The network trains on a bounded labelled
sample and then scores every whole text where it lies, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailpulse.llm.learning import Adam, fold, labelled_sample, sigmoid
from retailpulse.llm.text import documents, filter_rows, id_and_text, mix, steps, words_of

PASSAGE_WORDS = 64
WORD_BINS = 64
# Byte classes: control, space, each sign of its own where it tells prose from junk, digits, letters.
BYTE_CLASS = np.full(256, 15)
BYTE_CLASS[:32], BYTE_CLASS[32], BYTE_CLASS[48:58], BYTE_CLASS[65:91], BYTE_CLASS[97:123] = 0, 1, 2, 3, 4
for _place, _signs in enumerate((b"!", b"|", b"#*$%&", b"<>{}[]", b".", b",", b"-_=+/\\", b"\"'():;?"), start=5):
    BYTE_CLASS[list(_signs)] = _place
FEATURES = 16 + WORD_BINS + 4


def passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature rows of all passages, and each text's first row (a text has one at least)."""
    words = words_of(texts)
    counts = np.diff(words.first)
    rows = np.maximum(1, -(-counts // PASSAGE_WORDS))
    first = np.concatenate([[0], np.cumsum(rows)])
    within = np.arange(len(words.hashes)) - np.repeat(words.first[:-1], counts)
    row = np.repeat(first[:-1], counts) + within // PASSAGE_WORDS
    total = int(first[-1])
    size = np.maximum(1, np.bincount(row, minlength=total)).astype(np.float32)

    # Bytes are dealt to the passage of the word they belong to or follow.
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if at[-1] > at[0] else np.zeros(0, np.uint8)
    inside = ~((raw == 32) | ((raw >= 9) & (raw <= 13)))
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    starts = (at[:-1] - at[0])[np.diff(at) > 0]
    begins[starts] = inside[starts]
    owner = np.cumsum(begins) - 1
    byte_row = np.where(owner >= 0, row[np.maximum(owner, 0)] if len(row) else 0, 0)
    kinds = np.bincount(byte_row * 16 + BYTE_CLASS[raw], minlength=total * 16).reshape(total, 16)
    bins = np.bincount(row * WORD_BINS + (words.hashes % np.uint64(WORD_BINS)).astype(np.int64),
                       minlength=total * WORD_BINS).reshape(total, WORD_BINS)
    bytes_in = np.maximum(1, kinds.sum(axis=1)).astype(np.float32)
    key = mix(words.hashes + row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, seen = np.unique(key, return_index=True)
    distinct = np.bincount(row[seen], minlength=total)
    again = np.zeros(len(row), dtype=np.int64)
    again[1:] = (words.hashes[1:] == words.hashes[:-1]) & (row[1:] == row[:-1])
    shape = np.stack([
        distinct / size,
        np.bincount(row, weights=again, minlength=total) / size,
        np.minimum(bytes_in / size / 10, 3),
        size / PASSAGE_WORDS,
    ], axis=1)
    out = np.concatenate([4 * np.sqrt(kinds / bytes_in[:, None]), 2 * np.sqrt(bins / size[:, None]), 2 * shape], axis=1)
    return out.astype(np.float32), first


class AttentionModel:
    """Passage encoder, gated attention and the document's logistic output."""

    def __init__(self, hidden: int = 16, gate: int = 8, seed: int = 3):
        rng = np.random.default_rng(seed)
        shapes = {"encode": (FEATURES, hidden), "look": (hidden, gate), "gate": (hidden, gate), "weigh": (gate,),
                  "judge": (hidden,)}
        self.params = {k: rng.normal(0, 1 / np.sqrt(s[0]), s) for k, s in shapes.items()}
        self.params |= {"shift": np.zeros(hidden), "bias": np.zeros(1)}

    def forward(self, x: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        p = self.params
        code = np.tanh(x @ p["encode"] + p["shift"])
        look, gate = np.tanh(code @ p["look"]), sigmoid(code @ p["gate"])
        raw = (look * gate) @ p["weigh"]
        bag = np.repeat(np.arange(len(first) - 1), np.diff(first))
        power = np.exp(raw - np.maximum.reduceat(raw, first[:-1])[bag])
        weight = power / np.add.reduceat(power, first[:-1])[bag]
        pooled = np.add.reduceat(weight[:, None] * code, first[:-1])
        return {"code": code, "look": look, "gate": gate, "bag": bag, "weight": weight, "pooled": pooled,
                "score": sigmoid(pooled @ p["judge"] + p["bias"])}

    def gradients(self, x: np.ndarray, first: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        p, s = self.params, self.forward(x, first)
        error = (s["score"] - label) / len(label)
        at_passage = np.outer(error, p["judge"])[s["bag"]]
        pull = (at_passage * s["code"]).sum(axis=1)
        mean_pull = np.add.reduceat(s["weight"] * pull, first[:-1])[s["bag"]]
        raw = s["weight"] * (pull - mean_pull)
        look = np.outer(raw, p["weigh"]) * s["gate"] * (1 - s["look"] ** 2)
        gate = np.outer(raw, p["weigh"]) * s["look"] * s["gate"] * (1 - s["gate"])
        code = s["weight"][:, None] * at_passage + look @ p["look"].T + gate @ p["gate"].T
        code *= 1 - s["code"] ** 2
        grads = {"encode": x.T @ code, "shift": code.sum(axis=0), "look": s["code"].T @ look,
                 "gate": s["code"].T @ gate, "weigh": (s["look"] * s["gate"]).T @ raw,
                 "judge": s["pooled"].T @ error, "bias": np.array([error.sum()])}
        return {k: g + 1e-4 * p[k] for k, g in grads.items()}


def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Passage features of labelled texts, one row per document."""
    for batch in steps(batches):
        x, first = passages(batch.column("text"))
        rows = [x[a:b].tobytes() for a, b in zip(first[:-1], first[1:])]
        yield pa.record_batch([batch.column("label"), pa.array(rows, pa.binary())], ["label", "passages"])


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", sample_rows: int = 4000,
        rounds: int = 400, batch_rows: int = 256) -> AttentionModel:
    """Train on at most ``sample_rows`` labelled documents; without any, every score is 0.5."""
    sample = labelled_sample(id_and_text(docs), labels, label, sample_rows)
    rows = sample.mapInArrow(encode, "label int, passages binary").collect()
    model = AttentionModel()
    if not rows:
        model.params["judge"][:] = 0
        return model
    x = [np.frombuffer(r.passages, np.float32).reshape(-1, FEATURES) for r in rows]
    y = np.array([r.label for r in rows], dtype=np.float64)
    rng, optimizer = np.random.default_rng(5), Adam(model.params, 0.01)
    for _ in range(rounds):
        chosen = rng.choice(len(x), min(batch_rows, len(x)), replace=False)
        first = np.concatenate([[0], np.cumsum([len(x[i]) for i in chosen])])
        optimizer.update(model.gradients(np.concatenate([x[i] for i in chosen]), first, y[chosen]))
    return model


def score(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """``doc_id`` and ``score``, 0 to 1, of every text; a missing text scores as an empty one."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            result = model.forward(*passages(batch.column("text")))["score"]
            yield pa.record_batch([batch.column("doc_id"), pa.array(result)], ["doc_id", "score"])

    return id_and_text(docs).mapInArrow(run, "doc_id long, score double")


def keep_good(docs: DataFrame, model: AttentionModel, least: float = 0.3) -> DataFrame:
    """The documents that score ``least`` or more, with all their columns."""
    return filter_rows(docs, lambda batch: model.forward(*passages(batch.column("text")))["score"] >= least)


def passage_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from four of five folds of the labels."""
    docs = documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held_out = fold(5) == 0
    model = fit(docs, labels.where(~held_out))
    return score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
