"""From raw documents to packed training sequences.

Each stage works on what the one before it kept. All but the last return the
columns of ``documents``; the last returns the packed pieces. A missing text
is treated as an empty one. Rows that repeat an id and its text go through together,
and so do documents without an id, which no stage compares with others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailpulse.llm import decontamination, near_copies, packing, passage_quality, repeats
from retailpulse.llm.running import written
from retailpulse.llm.text import documents
from retailpulse.llm.tokens import default_tokenizer

SHORTEST_ITEM = 8  # words of a benchmark item that makes a document a leak


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return passage_quality.keep_good(docs, passage_quality.fit(docs, labels))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    groups = near_copies.near_copies(spark, docs)
    # Once written, the copies have a known size, which decides whether the texts have to be shuffled.
    copies = written(spark, groups.where("component_id <> doc_id").select("doc_id"), "copies")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document holds, and drop documents of which nothing is left."""
    cut = repeats.remove_repeats(spark, docs).where("n_removed < n_words or n_words = 0")
    columns = {name: F.col(f"other.`{name}`") for name in docs.columns if name not in ("doc_id", "text")}
    columns |= {"doc_id": F.col("doc_id"), "text": F.col("text")}
    if "n_chars" in columns:
        columns["n_chars"] = F.length("text").cast("long")
    return cut.select([columns[name].alias(name) for name in docs.columns])


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold a benchmark item, but for items so short that ordinary text holds them by chance."""
    return decontamination.drop_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"), least_words=SHORTEST_ITEM)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into training sequences, each with the corpus's mixture of sources."""
    return packing.pack(spark, docs, default_tokenizer())


STAGES = [
    ("quality", keep_quality),
    ("near_copies", keep_one_of_each),
    ("repeated_passages", cut_repeats),
    ("decontamination", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``, each written to the shared folder before the next."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = written(spark, stage(spark, docs, folder), name)
    return docs
