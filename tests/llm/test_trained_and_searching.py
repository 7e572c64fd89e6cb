"""Trained scorers by their accuracy on held-out rows, and the benchmark search by brute force."""

from __future__ import annotations

import random

from retailpulse.llm import decontamination, passage_quality, toxicity


def test_held_out_quality(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rows = passage_quality.passage_quality(spark, sf001).join(labels, "doc_id").where("held_out").collect()
    assert sum(row.predicted == row.quality for row in rows) >= 0.95 * len(rows)


def test_held_out_toxicity(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rows = toxicity.toxicity(spark, sf001).join(labels, "doc_id").where("held_out").collect()
    assert sum(row.predicted for row in rows if not row.toxic) <= 0.02 * len(rows)
    toxic = [row.predicted for row in rows if row.toxic]
    assert sum(toxic) >= 0.6 * len(toxic)


def test_a_pair_of_terms_can_decide(spark):
    """Made-up texts: either word alone is harmless, both together are not."""
    rng = random.Random(1)
    rows = []
    for i in range(1200):
        one, two = rng.random() < 0.5, rng.random() < 0.5
        rows.append((i, " ".join(["plain", *["qqqone"] * one, *["zzztwo"] * two]), int(one and two)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    scores = {r.doc_id: r.score for r in toxicity.score(docs, model).collect()}
    assert all((scores[i] >= 0.5) == bool(label) for i, _, label in rows)


def test_scores_of_odd_tables(spark, corpus, no_documents, no_ids):
    nothing = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for module in (passage_quality, toxicity):
        model = module.fit(corpus, nothing)
        assert {row.score for row in module.score(corpus, model).collect()} == {0.5}
        assert module.score(no_documents, model).count() == 0
        assert module.score(no_ids, model).count() == 5


def test_edited_items_are_found(spark, no_documents, no_ids):
    """Made-up benchmark items, copied with up to a fifth of their words edited."""
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    items = [(i, " ".join(word() for _ in range(rng.randint(15, 60)))) for i in range(40)]
    items += [(90, "too short"), (91, None)]
    docs = []
    for i, text in items[:40]:
        words = text.split()
        for at in rng.sample(range(len(words)), i % 3):
            words[at] = word()
        docs.append((i, " ".join([*(word() for _ in range(i)), *words, *(word() for _ in range(30))])))
        docs.append((100 + i, " ".join(word() for _ in range(100))))
    bench = spark.createDataFrame(items, "item_id long, text string")
    corpus = spark.createDataFrame(docs, "doc_id long, text string")
    found = decontamination.find_items(corpus, bench).collect()
    assert {(row.doc_id, row.item_id, row.distance) for row in found} == {(i, i, i % 3) for i in range(40)}
    assert {row.doc_id for row in decontamination.drop_leaks(corpus, bench).collect()} == {100 + i for i in range(40)}
    assert decontamination.find_items(no_documents, bench).count() == 0
    assert decontamination.drop_leaks(no_ids, bench).count() == 5


def test_items_with_a_full_fifth_edited_are_found(spark):
    """Made-up items of 8 to 400 words, copied with as many edits as are allowed."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefgh", k=12))
    items = [[word() for _ in range(n)] for n in [*range(8, 60), 100, 299, 300, 400]]
    docs, expected = [], set()
    for i, item in enumerate(items):
        edits = len(item) // 5
        cut = edits * 5 // 12
        spread, chosen = list(item), list(item)
        for k in range(edits):
            spread[k * len(item) // edits + 2] = word()
        for at in rng.sample(range(len(item)), edits):
            chosen[at] = word()
        longer = list(item)
        for at in sorted(rng.sample(range(1, len(item)), edits), reverse=True):
            longer.insert(at, word())
        for copy in (spread, chosen, longer, item[cut : len(item) - (edits - cut)]):
            expected.add((len(docs), i, edits))
            docs.append((len(docs), " ".join([*(word() for _ in range(i)), *copy, *(word() for _ in range(30))])))
    bench = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    found = decontamination.find_items(spark.createDataFrame(docs, "doc_id long, text string"), bench).collect()
    assert {(row.doc_id, row.item_id, row.distance) for row in found} == expected


def test_short_items_are_found(spark):
    """Made-up items of one to seven words; only from five words on may one be edited."""
    items = ["Yes", "who wrote it", "when did the war end", "how many moons does the planet have", "", None]
    texts = ["he said yes and yes", "ask WHO wrote\nit today", "who read it", "so when did the war stop then", "did war",
             "how many moons does a planet have", "", None]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontamination.find_items(docs, bench).collect()
    assert {(r.doc_id, r.item_id, r.distance) for r in found} == {(0, 0, 0), (1, 1, 0), (3, 2, 1), (5, 3, 1)}
    assert decontamination.drop_leaks(docs, bench).count() == 8
    assert {r.doc_id for r in decontamination.drop_leaks(docs, bench, least_words=3).collect()} == {0, 2, 4, 6, 7}
