"""Small corpora that every corpus operator is tried on."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import DataFrame, SparkSession

# All texts here are made up for the tests.
SCHEMA = "doc_id long, text string, source string, shard string, size string"


def made_up_texts(count: int = 60, seed: int = 4) -> list[str]:
    """Random prose with copies, near copies and shared passages."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdeéö", k=rng.randint(1, 7))) for _ in range(400)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.choice([2, 9, 18, 19, 20, 21, 60, 200]))) for _ in range(count)]
    passage = " ".join(rng.choices(vocabulary, k=30))
    for i in range(0, count, 5):
        texts[i] = f"{texts[i]} {passage}\n{texts[i - 1]}"
    for i in range(2, count, 4):  # near copies
        words = texts[i - 1].split(" ")
        words[rng.randrange(len(words))] = "changed"
        texts[i] = " ".join(words)
    return texts + texts[:8]


@pytest.fixture(scope="session")
def corpus(spark: SparkSession) -> DataFrame:
    rows = [(i, text, f"src{i % 3}", "x", None) for i, text in enumerate(made_up_texts())]
    odd = [None, "", " \t\n", "one", "TWO  words", "日本語 🎉", "a b c " * 3000, "<|endoftext|> x\n\n y "]
    rows += [(1000 + i, text, None, None, None) for i, text in enumerate(odd)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def no_ids(spark: SparkSession) -> DataFrame:
    """Documents without an id, and repeated rows."""
    rows = [(None, "some text without an id", "s", None, None)] * 2 + [(7, None, None, None, None)] * 2
    return spark.createDataFrame(rows + [(7, "another text", "s", None, None)], SCHEMA)
