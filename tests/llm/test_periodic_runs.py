"""Runs against a search that tries every period."""

from __future__ import annotations

import random

import pytest

from retailpulse.llm.periodic_runs import periodic_runs, run_report


def all_runs(words, times, least):
    found = {}
    for period in range(1, len(words) // times + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(least, times * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def collapsed(words, runs):
    cut = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in cut)


def made_up_texts():
    rng = random.Random(8)
    texts = []
    for _ in range(150):
        words = []
        while len(words) < rng.choice([5, 40, 150]):
            block = rng.choices("abcd", k=rng.randint(1, 6))
            words += (block * rng.randint(1, 7))[: rng.randint(1, 40)]
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize(("times", "least"), [(4, 6), (2, 4), (3, 1)])
def test_runs_equal_those_of_a_plain_search(spark, times, least):
    texts = made_up_texts() + ["a " * 4000, "", None, " \n", "x\ty\n" * 9, "日本 語 " * 5]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, runs int")
    found = {r.doc_id: r for r in periodic_runs(docs.repartition(3), times, least).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = all_runs(words, times, least)
        assert [tuple(run) for run in found[i].runs] == runs
        assert found[i].text == (collapsed(words, runs) if runs else text or "")


def test_the_report_names_the_longest_run(spark):
    text = "m n " + "a b " * 5 + "c " * 10
    docs = spark.createDataFrame([(1, text), (2, "no run here"), (None, text)], "doc_id long, text string")
    found = {r.doc_id: r for r in run_report(docs).collect()}
    assert found[1][1:6] == (2, 2, 10, 2, 5000)
    assert found[2][1:6] == (0, None, None, None, None)
    assert found[None][1:] == found[1][1:]
    assert run_report(docs.limit(0)).collect() == []
