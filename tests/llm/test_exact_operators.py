"""The exact corpus operators against brute force on small corpora."""

from __future__ import annotations

import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from retailpulse.llm import near_copies, packing, quality_rules, repeats, sharding, token_counts, tokens, wavelet
from retailpulse.llm.tokens import default_tokenizer

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def texts_of(df) -> dict:
    return {row.doc_id: row.text or "" for row in df.select("doc_id", "text").collect()}


def test_quality_measures(corpus):
    rows = {row.doc_id: row for row in quality_rules.apply_rules(corpus).collect()}
    for doc_id, text in texts_of(corpus).items():
        words = WORD.findall(text)
        lines = [line for line in text.split("\n") if WORD.search(line)]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        row = rows[doc_id]
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert row.n_symbols == sum(text.count(symbol) for symbol in "#*$%&|<>")
        assert (row.n_dup_lines, row.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))
        stops = sum(word.lower() in quality_rules.STOP_WORDS for word in words)
        fine = words and (2 <= row.word_chars / len(words) <= 14 and row.n_symbols <= 0.3 * len(words)
                          and stops >= 0.02 * len(words) and row.n_dup_lines <= 0.3 * len(lines))
        assert row.kept == bool(fine and not row.base_failed)


def test_plain_prose_is_kept_and_tables_of_symbols_are_not(spark):
    prose = " ".join(f"the word{i} of line{i}" for i in range(20))
    texts = [prose, " ".join(f"{i}|#" for i in range(80)), None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.kept, r.broken_rules) for r in quality_rules.apply_rules(docs).collect()}
    assert found[0] == (True, []) and found[1] == (False, ["too_many_symbols", "too_few_stop_words"]) and not found[2][0]


def brute_groups(texts: dict, size: int, percent: int) -> dict:
    sets = {}
    for doc_id, text in texts.items():
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), word) for word in WORD.findall(text)]
        sets[doc_id] = {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    root = {doc_id: doc_id for doc_id in texts}
    changed = True
    while changed:
        changed = False
        for a in texts:
            for b in texts:
                if root[a] < root[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    root[b], changed = root[a], True
                elif root[b] < root[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    root[a], changed = root[b], True
    return {doc_id: (len(sets[doc_id]), root[doc_id]) for doc_id in texts}


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (2, 80)])
def test_near_copies(spark, corpus, words, percent):
    found = near_copies.near_copies(spark, corpus, words, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_groups(texts_of(corpus), words, percent)


@pytest.mark.parametrize("percent", [70, 50])
def test_small_near_copies_at_low_similarity(spark, percent):
    """Made-up texts in pairs: all words of the shorter one are in the longer one."""
    sizes = [(a, b) for b in range(2, 10) for a in range(1, b)]
    texts = [" ".join(f"w{pair}x{k}" for k in range(size)) for pair, both in enumerate(sizes) for size in both]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = near_copies.near_copies(spark, docs, 1, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_groups(dict(enumerate(texts)), 1, percent)


def test_large_near_copies_at_the_edge_of_the_threshold(spark):
    """Made-up texts in pairs, the shorter one just large enough to link, or one word too short; bitmaps differ in width."""
    sizes = [(least - short, size) for size, least in [(256, 231), (520, 468), (1030, 927), (9100, 8190)] for short in (0, 1)]
    texts = [" ".join(f"w{pair}x{k}" for k in range(size)) for pair, both in enumerate(sizes) for size in both]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row.doc_id: row.component_id for row in near_copies.near_copies(spark, docs, 1, 90).collect()}
    assert found == {doc: doc - 1 if doc % 4 == 1 else doc for doc in range(len(texts))}


def test_list_entries_are_shuffled_once(spark):
    # Sets 1 and 2 share the n-gram 7; set 3, which shares it too, is too large to link to them.
    rows = [(1, 10, [7, 5]), (2, 11, [7, 6]), (3, 90, [7, 8])]
    sets = spark.createDataFrame(rows, "doc_id long, size long, listed array<long>")
    found = near_copies.list_entries(sets, near_copies.Threshold(80))
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    assert sorted((r.doc_id, r.ngram, r.blocks) for r in found.collect()) == [(1, 7, 1), (2, 7, 1)]


def test_near_copies_that_share_only_frequent_ngrams(spark):
    """Made-up texts of 24 out of 40 words: every word is in more texts than one block of a list holds."""
    rng = np.random.default_rng(6)
    count = 2 * near_copies.LIST_AT_ONCE
    has = np.zeros((count, 40), dtype=np.float32)
    chosen = rng.random(has.shape).argsort(axis=1)
    chosen[count // 2 :] = chosen[: count // 2]
    chosen[count // 2 :, 23] = chosen[: count // 2, 24]  # the later half are copies with one word changed
    np.put_along_axis(has, chosen[:, :24], 1, axis=1)
    docs = spark.createDataFrame([(i, " ".join(f"w{k}" for k in np.flatnonzero(row))) for i, row in enumerate(has)],
                                 "doc_id long, text string")
    common = has @ has.T
    root = np.arange(count)
    links = np.argwhere(np.triu(100 * common >= 80 * (48 - common), 1))
    while (root[links[:, 0]] != root[links[:, 1]]).any():
        least = root[links].min(axis=1)
        np.minimum.at(root, links[:, 0], least)
        np.minimum.at(root, links[:, 1], least)
    rows_at_once = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(rows_at_once)
    spark.conf.set(rows_at_once, 300)
    try:
        found = near_copies.near_copies(spark, docs, words=1, percent=80).collect()
    finally:
        spark.conf.set(rows_at_once, before)
    assert {row.doc_id: row.component_id for row in found} == dict(enumerate(root.tolist()))


def check_repeats(spark, corpus):
    texts = texts_of(corpus)
    first: dict = {}
    for doc_id in sorted(texts):
        words = WORD.findall(texts[doc_id])
        for i in range(len(words) - 12):
            first.setdefault(tuple(words[i : i + 13]), doc_id)
    for row in repeats.remove_repeats(spark, corpus).collect():
        words = WORD.findall(texts[row.doc_id])
        cut = {i + k for i in range(len(words) - 12) if first[tuple(words[i : i + 13])] < row.doc_id for k in range(13)}
        assert (row.n_words, row.n_removed) == (len(words), len(cut))
        kept = " ".join(word for i, word in enumerate(words) if i not in cut)
        assert row.text == (kept if cut else texts[row.doc_id])


def test_repeats(spark, corpus):
    check_repeats(spark, corpus)


def test_passages_of_a_frequent_prefix_are_dealt_out(spark, monkeypatch):
    """Made-up texts around one common line; every tenth also repeats the text before it."""
    rng = np.random.default_rng(3)
    texts: list[str] = []
    for i in range(300):
        around = [" ".join(f"w{k}" for k in rng.integers(0, 10**6, 12)) for _ in range(2)]
        texts.append(f"{around[0]} one line that every page of the site has at its top {around[1]}")
        if i % 10 == 9:
            texts[i] += f"\n{texts[i - 1]}"
    grow = repeats.mark_repeats

    def watched(batches):
        held: dict = {}
        return grow(bounded(batch, held) for batch in batches)

    def bounded(batch, held):
        if batch.num_rows:
            for prefix, nodes in zip(batch.column("prefix").to_pylist(), batch.column("nodes").to_pylist()):
                held.setdefault(prefix, set()).update(nodes[i : i + 8] for i in range(0, len(nodes), 8))
            assert max(map(len, held.values()), default=0) <= 200, "a subtree is too large"
        return batch

    monkeypatch.setattr(repeats, "mark_repeats", watched)
    monkeypatch.setattr(repeats, "NODES_AT_ONCE", 100, raising=False)
    check_repeats(spark, spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    loaded = Tokenizer.from_file(default_tokenizer())
    return lambda text: loaded.encode(text, add_special_tokens=False).ids


def test_packing_keeps_every_token(spark, corpus, tokenizer):
    pieces = packing.pack(spark, corpus, default_tokenizer(), sequence_tokens=256, packet_tokens=64).collect()
    ids: dict = {}
    for piece in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        held = ids.setdefault(piece.doc_id, [])
        assert piece.start == len(held)
        held += np.frombuffer(piece.ids, "<u4").tolist()
    assert ids == {doc_id: tokenizer(text) + [1] for doc_id, text in texts_of(corpus).items()}
    places = sorted((p.sequence_id * 256 + p.offset, p.length) for p in pieces)
    assert [place for place, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]


def test_packing_follows_wanted_shares(spark):
    docs = spark.createDataFrame([(i, "word " * 50, "ab"[i % 2]) for i in range(400)], "doc_id long, text string, source string")
    shares = spark.createDataFrame([("a", 0.75), ("b", 0.25)], "source string, share double")
    pieces = packing.pack(spark, docs, default_tokenizer(), shares=shares, sequence_tokens=512).collect()
    early = [p for p in pieces if p.sequence_id < 16]
    part = sum(p.length for p in early if p.source == "a") / sum(p.length for p in early)
    assert part == pytest.approx(0.75, abs=0.02)


def test_wavelet_shards(spark, corpus, tokenizer):
    shards = wavelet.write_shards(spark, corpus, default_tokenizer(), shard_tokens=500)
    before = 0
    for row in sorted(wavelet.read_documents(shards).collect(), key=lambda r: r.doc_id):
        ids = tokenizer(texts_of(corpus)[row.doc_id]) + [0]
        assert (row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (before, len(ids), ids)
        before += len(ids)


def test_encoder_forgets_when_its_table_is_full(monkeypatch, tokenizer):
    from tokenizers import Tokenizer

    monkeypatch.setattr(tokens, "FEWEST_SLOTS", 16)
    monkeypatch.setattr(tokens, "MOST_SLOTS", 64)
    with open(default_tokenizer(), encoding="utf-8") as file:
        content = file.read()
    encoder, whole = tokens.Encoder(content), Tokenizer.from_str(content)
    for first in range(0, 400, 20):
        text = " ".join(f"word{i} and" for i in range(first, first + 20))
        found = encoder.encode(pa.array([text, "", text[::-1]]))
        assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [whole.encode(t).ids for t in (text, "", text[::-1])]
        assert len(encoder.known) <= 128


def test_wavelet_queries():
    tokens = np.random.default_rng(2).integers(0, 40, 1500).astype(np.uint32)
    matrix = wavelet.WaveletMatrix.build(tokens)
    assert [matrix.access(i) for i in range(1500)] == tokens.tolist()
    for token in (0, 7, 39, 63, 5000):
        places = np.flatnonzero(tokens == token).tolist()
        assert matrix.count(token) == len(places)
        assert matrix.count(token, 100, 900) == sum(100 <= p < 900 for p in places)
        assert [matrix.locate(token, k) for k in range(len(places))] == places


def test_shards_are_equal_in_bytes(corpus):
    rows = sharding.shard_by_bytes(corpus.where("doc_id < 1000"), shards=5).collect()
    texts = texts_of(corpus)
    total = sum(row.size for row in rows)
    for shard in range(5):
        own = [row for row in rows if row.shard == shard]
        assert sorted(row.slot for row in own) == list(range(len(own)))
        assert abs(sum(row.size for row in own) - total / 5) <= 2 * max(row.size for row in rows)
    assert all(row.size == len(texts[row.doc_id].encode()) + 16 for row in rows)


def test_token_counts_equal_the_unigram_tokenizer(corpus):
    from tokenizers import Tokenizer, models, pre_tokenizers

    pieces = token_counts.read_pieces(token_counts.default_vocabulary())
    least = min(pieces.values())
    vocabulary = [("<unk>", least), *pieces.items(), *[(f"<0x{i:02X}>", least) for i in range(256)]]
    exact = Tokenizer(models.Unigram(vocabulary, 0, True))
    exact.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="always", split=True)
    counts = {row.doc_id: row.n_tokens for row in token_counts.count_tokens(corpus, pieces).collect()}
    assert counts == {doc_id: len(exact.encode(text).ids) for doc_id, text in texts_of(corpus).items()}


def test_odd_tables(spark, no_documents, no_ids):
    """Empty tables give empty results; missing and repeated ids keep every row."""
    pieces = {"▁a": -1.0, "a": -2.0}
    jobs = [
        quality_rules.apply_rules,
        lambda docs: near_copies.near_copies(spark, docs),
        lambda docs: repeats.remove_repeats(spark, docs),
        lambda docs: packing.pack(spark, docs, default_tokenizer()),
        lambda docs: wavelet.read_documents(wavelet.write_shards(spark, docs, default_tokenizer())),
        sharding.shard_by_bytes,
        lambda docs: token_counts.count_tokens(docs, pieces),
    ]
    for job in jobs:
        assert job(no_documents).count() == 0
        assert job(no_ids).count() == 5


def test_checksums_are_those_of_the_ids(spark, tmp_path, tokenizer):
    folder = str(tmp_path)
    spark.createDataFrame([(3, "x y"), (1, None)], "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    found = {r.doc_id: (r.start, r.ids_crc32) for r in wavelet.wavelet_shards(spark, folder).collect()}
    crc = lambda ids: zlib.crc32(np.array(ids, "<u4").tobytes())
    assert found == {1: (0, crc([0])), 3: (1, crc([*tokenizer("x y"), 0]))}
