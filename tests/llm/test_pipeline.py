"""The corpus pipeline's stages on small tables made up for the test."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, root string"
COLUMNS = ["doc_id", "text", "lang", "source", "n_chars", "size", "root"]


def prose(seed, words=80):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(words))


def table(spark, texts):
    rows = [(i, t, "en", None if i == 2 else "web", None if t is None else len(t), 7, "x") for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    item = prose(900, 30)
    spark.createDataFrame([(1, item), (2, "a b"), (3, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    good = [(i, prose(i)) for i in range(100)]
    bad = [(1000 + i, "buy now !!! " * 20) for i in range(100)]
    spark.createDataFrame([(i, int(i < 1000), 0) for i, _ in good + bad], "doc_id long, quality int, toxic int").write.parquet(
        f"{path}/labels.parquet")
    texts = good + bad + [(2000, good[5][1]), (2001, prose(3, 79) + " end"), (2002, f"{prose(7000)} {item} {prose(7001)}"),
                          (2003, None), (2004, ""), (2005, prose(7002)), (2005, prose(7002)), (None, prose(7003))]
    table(spark, texts).write.parquet(f"{path}/documents.parquet")
    return path


def ids(df):
    return sorted((row.doc_id if row.doc_id is not None else -1) for row in df.select("doc_id").collect())


def test_each_stage_takes_out_what_it_should(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.keep_quality(spark, docs, folder)
    assert not [i for i in ids(kept) if 1000 <= i < 1100] and set(range(100)) <= set(ids(kept))
    single = corpus_pipeline.keep_one_of_each(spark, docs.where("doc_id is null or doc_id not between 1000 and 1100"), folder)
    # 2000 copies 5, 2001 is 3 but for its last word; repeated rows and a document without an id stay.
    assert ids(single) == sorted([-1, *range(100), 2002, 2003, 2004, 2005, 2005])
    clean = corpus_pipeline.drop_leaks(spark, single, folder)
    assert set(ids(single)) - set(ids(clean)) == {2002}
    shared = prose(8000, 40)
    cut = corpus_pipeline.cut_repeats(spark, table(spark, [(1, f"one {shared}"), (2, f"{shared} two"), (3, shared), (4, None)]), folder)
    assert sorted((r.doc_id, r.text or "", r.n_chars or 0) for r in cut.collect()) == [
        (1, f"one {shared}", 4 + len(shared)), (2, "two", 3), (4, "", 0)]
    for stage in (kept, single, clean, cut):
        assert stage.columns == COLUMNS


def test_the_whole_pipeline_packs_what_is_left(spark, folder):
    packed = corpus_pipeline.run(spark, folder)
    found = set(ids(packed))
    assert set(range(100)) <= found and not found & {2000, 2001, 2002, *range(1000, 1100)}


def test_stages_take_an_empty_table(spark, folder):
    nothing = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, nothing, folder).count() == 0
