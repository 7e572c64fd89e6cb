"""Exact copies against a plain grouping of normalised texts."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from retailpulse.llm.exact_copies import find_copies, newest_copies, read_index, start_index

SCHEMA = "doc_id long, text string, source string, digest string, slice int"
FOLDED = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def land(spark, rows, folder, files=1):
    table = spark.createDataFrame([(*row, "s", "x", 1) for row in rows], SCHEMA)
    table.repartition(files).write.parquet(f"{folder}/documents.parquet")


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").translate(FOLDED)].append(doc_id)
    return sorted(
        (doc_id, max(ids), len(ids), doc_id == max(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items() for doc_id in ids
    )


def test_the_newest_copy_stays(spark, tmp_path):
    texts = ["Same TEXT", "same text", "same text ", None, "", "É", "é", "long " * 50_000, "LONG " * 50_000, "alone"]
    rows = list(enumerate(texts)) + [(100 + i, "a frequent text") for i in range(700)]
    land(spark, rows, tmp_path, files=4)
    assert sorted(map(tuple, newest_copies(spark, str(tmp_path)).collect())) == expected(rows)


def test_every_batch_finds_copies_from_all_earlier_ones(spark, tmp_path):
    rows = [(i, f"text {i % 7}") for i in range(60)]
    land(spark, rows, tmp_path, files=5)
    found = find_copies(spark, str(tmp_path), maxFilesPerTrigger=1)
    assert sorted((r.doc_id, r.keep_id, r.group_size) for r in found.collect()) == [e[:3] for e in expected(rows)]


def test_a_stopped_stream_goes_on_with_later_files(spark, tmp_path):
    index, progress = str(tmp_path / "index"), str(tmp_path / "progress")
    for day, rows in enumerate([[(1, "a"), (2, "b")], [(9, "A"), (3, "c")]]):
        land(spark, rows, tmp_path / f"landing/day={day}")
        start_index(spark, str(tmp_path / "landing"), index, progress, "day=*/documents.parquet").awaitTermination()
    kept = {(r["kept"]["doc_id"], r["group_size"]) for r in read_index(spark, index).collect()}
    assert kept == {(9, 2), (2, 1), (3, 1)}


def test_rows_without_ids_repeated_rows_and_an_empty_table(spark, tmp_path):
    land(spark, [(None, "x"), (5, "x"), (None, "y"), (None, "y"), (7, "z"), (7, "z")], tmp_path / "odd")
    found = find_copies(spark, str(tmp_path / "odd"))
    assert sorted(((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in found.collect())) == [
        (0, 0, 2, True), (0, 0, 2, True), (0, 5, 2, False), (5, 5, 2, True), (7, 7, 2, True), (7, 7, 2, True)]
    land(spark, [], tmp_path / "none")
    assert find_copies(spark, str(tmp_path / "none")).collect() == []


def test_texts_are_compared_in_full_where_digests_agree(spark, tmp_path):
    land(spark, [(1, "aa"), (2, "ab")], tmp_path)
    found = find_copies(spark, str(tmp_path), digest=lambda text: F.substring(text, 1, 1))
    with pytest.raises(Exception, match="different texts share a digest"):
        found.collect()
