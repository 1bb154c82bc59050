"""Exact copies, repeated passages and near copies against brute force."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np

import corpus_pipeline
from cardwatch.llm import blocks, exact_duplicates, near_duplicates, repeated_passages
from cardwatch.llm.components import connected_components
from cardwatch.llm.suffix_arrays import suffix_arrays
from tests.llm.rows import ODD, documents, prose


def test_largest_id_stands_for_equal_texts_and_the_index_remembers(spark):
    index = exact_duplicates.new_index(spark)
    texts = ["one", "two", "one", None, "", "One"]
    rows = {r.doc_id: r for r in exact_duplicates.mark_copies(documents(spark, texts), index).collect()}
    assert [rows[i].keep_id for i in range(1, 7)] == [3, 2, 3, 5, 5, 6]
    assert [rows[i].group_size for i in range(1, 7)] == [2, 1, 2, 2, 2, 1]
    assert [i for i in rows if rows[i].kept] == [i for i in rows if i in (2, 3, 5, 6)]
    assert rows[4].text_sha256 == hashlib.sha256(b"").hexdigest()
    later = exact_duplicates.mark_copies(documents(spark, ["one", "new"], first=50), exact_duplicates.DigestIndex(spark, index.path)).collect()
    assert {r.doc_id: (r.keep_id, r.kept) for r in later} == {50: (3, False), 51: (51, True)}
    assert index.read().count() == 5


def test_suffix_arrays_equal_sorting():
    rng = random.Random(1)
    for _ in range(60):
        top = rng.choice([2, 3, 5])
        texts = [[rng.randint(1, top) for _ in range(rng.randrange(60))] + [0] for _ in range(5)] + [[1, 2] * 20 + [1, 0]]
        order, start = suffix_arrays(np.array(sum(texts, [])), np.array([len(t) for t in texts])), 0
        for text in texts:
            assert (order[start : start + len(text)] - start).tolist() == sorted(range(len(text)), key=lambda i: text[i:])
            start += len(text)


def test_repeated_passages_equal_brute_force(spark, monkeypatch):
    shared, other = prose(1, 90), prose(2, 120)
    texts = [*ODD, prose(3, 50) + shared + prose(4, 60), shared + "é" + other, other[:450] + prose(5, 30), prose(6, 80) + other, shared[:399], "Of " * 300, prose(7, 200), prose(7, 200)]
    raw = [(t or "").encode() for t in texts]
    seen = Counter(r[i : i + 400] for r in raw for i in range(len(r) - 399))
    for most in (64, 1):
        monkeypatch.setattr(repeated_passages, "MOST_RUNS", most)
        rows = {r.doc_id: r for r in repeated_passages.remove_repeated_passages(documents(spark, texts)).collect()}
        for i, r in enumerate(raw, 1):
            gone = np.zeros(len(r) + 1, bool)
            for k in range(len(r) - 399):
                gone[k : k + 400] |= seen[r[k : k + 400]] > 1
            kept = bytes(b for b, g in zip(r, gone, strict=False) if not g)
            spans = int((np.diff(np.r_[0, gone.astype(int)]) == 1).sum())
            assert (rows[i].n_removed, rows[i].n_spans, rows[i].kept_sha256) == (gone.sum(), spans, hashlib.sha256(kept).hexdigest())


def test_components(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, 101), (102, 101), (7, 7)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(2, 41)} | {101: 100, 102: 100}


def _variants(seed, count):
    """Made-up near copies: one text with a few words exchanged each time."""
    rng, words = random.Random(seed), prose(seed, 150).split()
    out = []
    for k in range(count):
        own = list(words)
        for _ in range(rng.randrange(6)):
            own[rng.randrange(len(own))] = f"new{k}"
        out.append(" ".join(own))
    return out


def test_near_duplicates_equal_brute_force(spark, monkeypatch):
    texts = [*ODD, "three short words", "Three, short words!", *_variants(1, 12), *_variants(2, 5), prose(9, 200), prose(9, 200)]
    sets = []
    for text in texts:
        words = [w.decode() for w in near_duplicates_words(text)]
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    linked = defaultdict(set)
    for i, a in enumerate(sets, 1):
        for j, b in enumerate(sets, 1):
            if i != j and a and b and len(a & b) >= 0.8 * len(a | b):
                linked[i].add(j)
    for block in (1000, 4):
        monkeypatch.setattr(blocks, "BLOCK", block)
        rows = {r.doc_id: r for r in near_duplicates.near_duplicates(documents(spark, texts)).collect()}
        for i in range(1, len(texts) + 1):
            reached, front = {i}, {i}
            while front:
                front = set().union(*(linked[k] for k in front)) - reached
                reached |= front
            assert (rows[i].class_id, rows[i].n_links, rows[i].kept) == (min(reached), len(linked[i]), i == min(reached))


def test_links_right_at_the_limit_are_found(spark):
    texts = []
    for k in range(200):
        own = prose(100 + k, 100).split()
        # Ten new words at the end leave 86 of 106 shingles in common; eleven, 85 of 107, are too many.
        texts += [" ".join(own), " ".join(own[:90] + [f"n{i}x{k}" for i in range(10)]), " ".join([f"m{i}x{k}" for i in range(11)] + own[11:])]
    rows = {r.doc_id: r.n_links for r in near_duplicates.near_duplicates(documents(spark, texts)).collect()}
    found = [rows[3 * k + 1] for k in range(200)]
    assert max(found) == 1 and sum(found) >= 198
    assert all(rows[3 * k + 3] == 0 for k in range(200))


def test_repeated_rows_count_as_copies(spark):
    first, second = _variants(3, 1)[0], _variants(3, 1)[0] + " more"
    docs = documents(spark, [first, second])
    rows = near_duplicates.near_duplicates(docs.union(docs.where("doc_id = 1"))).collect()
    assert sorted((r.doc_id, r.class_id, r.n_links, r.kept) for r in rows) == [(1, 1, 2, True), (1, 1, 2, True), (2, 1, 2, False)]


def _left(stage, spark, rows):
    left = stage(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    return sorted(((r.doc_id, r.text) for r in left.collect()), key=str)


def test_one_row_of_each_text_stays_whatever_the_ids(spark):
    rows = [(1, "one"), (1, "one"), (2, "two"), (3, "two"), (2, "other"), (None, "none"), (None, "none"), (4, None), (5, "")]
    assert _left(corpus_pipeline.drop_copies, spark, rows) == sorted([(1, "one"), (3, "two"), (2, "other"), (None, "none"), (5, "")], key=str)


def test_one_row_of_each_group_of_similar_texts_stays_whatever_the_ids(spark):
    text, other = prose(1, 80), prose(2, 80)
    rows = [(7, text + " more"), (7, other), (None, text), (5, text), (5, text), (8, ""), (8, "short")]
    assert _left(corpus_pipeline.drop_near_copies, spark, rows) == sorted([(5, text), (7, other), (8, ""), (8, "short")], key=str)


def near_duplicates_words(text):
    from cardwatch.llm.texts import words_of

    return words_of(text or "")


def test_no_documents(spark):
    none = documents(spark, [])
    assert near_duplicates.near_duplicates(none).count() == 0
    assert repeated_passages.remove_repeated_passages(none).count() == 0
    assert exact_duplicates.mark_copies(none, exact_duplicates.new_index(spark)).count() == 0
