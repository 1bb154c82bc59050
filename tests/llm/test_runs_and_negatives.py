"""Periodic runs and hard negatives against brute force, on made-up rows."""

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from cardwatch.llm import hard_negatives, periodic_runs
from cardwatch.llm.residue_products import LeftFactor
from tests.llm.rows import ODD, documents, prose


def _runs(words):
    """Every run by trying all periods and starts."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            shorter = any(all(words[i] == words[i + p] for i in range(start, start + length - p)) for p in range(1, period))
            if end > start and length >= max(6, 4 * period) and not shorter:
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_brute_force():
    rng = random.Random(3)
    for _ in range(300):
        texts = []
        for _ in range(3):
            letters = rng.choice([1, 2, 3, 5])
            own = [b"%d" % rng.randrange(letters) for _ in range(rng.randrange(50))]
            turn = [b"%d" % rng.randrange(4) for _ in range(rng.randrange(1, 12))]
            texts.append(own + turn * rng.randrange(7) + turn[: rng.randrange(12)] + own[:5])
        assert periodic_runs.find_runs(texts) == [_runs(t) for t in texts]


def test_looping_texts_collapse_and_are_described(spark):
    texts = [*ODD, "so on " * 40, "a b " + "x y z " * 4 + "end", "no no no no no", "no\n" * 6, prose(1, 300), prose(2, 30) + " " + (prose(3, 25) + " ") * 9]
    collapsed = periodic_runs.collapse_runs(documents(spark, texts)).cache()
    left = {r.doc_id: r for r in collapsed.collect()}
    described = {r.doc_id: r for r in periodic_runs.describe_runs(collapsed).collect()}
    assert len(left) == len(texts)
    for i, text in enumerate(texts, 1):
        words = (text or "").encode().split()
        runs, gone = _runs(words), set()
        for start, length, period in runs:
            gone.update(range(start + period, start + length))
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone)
        assert ([tuple(r) for r in left[i].runs], left[i].text.encode()) == (runs, kept)
        line = described[i]
        longest = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None,) * 3)
        assert (line.n_runs, line.start, line.length, line.period) == (len(runs), *longest)
        assert line.exponent_milli == (1000 * longest[1] // longest[2] if runs else None)
        assert line.runs_sha256 == hashlib.sha256("".join("%d,%d,%d\n" % r for r in runs).encode()).hexdigest()
        assert line.collapsed_sha256 == hashlib.sha256(kept).hexdigest()


def test_residue_products_are_exact():
    rng = np.random.default_rng(1)
    for size, width in ((3, 5), (300, 64), (70_000, 200), (1_000_000, 130)):
        left, right = rng.integers(-size, size, (9, width)), rng.integers(-size, size, (7, width))
        left[0], right[0], right[1] = size, size, -size
        assert (LeftFactor(left).times(right, slice(None)) == left @ right.T).all()


VECTORS = "vec_id long, label int, embedding array<float>, score string, block int"


def _vectors(count, width=6):
    rng = random.Random(2)
    rows = [(i, rng.randrange(3), [rng.uniform(-1, 1) for _ in range(width)], "x", None) for i in range(count)]
    for i in range(40, 60):  # equal vectors, so that ties decide
        rows[i] = (i, i % 3, rows[3][2], "x", None)
    odd = [None, [], [None] + [0.5] * 5, [float("nan")] * width, [float("inf")] * width, [1e30] * width, [0.25, -0.5]]
    return rows + [(count + i, 1, v, None, 1) for i, v in enumerate(odd)] + [(count + 50, None, [0.1] * width, None, 1)]


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    rows = _vectors(300)
    usable = [r for r in rows if r[1] is not None and r[2] is not None and all(x is not None and abs(x) < 1e6 for x in r[2])]
    vectors = np.array([[int(np.floor(256 * float(np.float32(x)))) for x in r[2]] + [0] * (6 - len(r[2])) for r in usable])
    ids, labels = np.array([r[0] for r in usable]), np.array([r[1] for r in usable])
    wanted = []
    for anchor in np.flatnonzero(ids % 10 == 0):
        scores = vectors @ vectors[anchor]
        best = [i for i in np.lexsort((ids, -scores)).tolist() if i != anchor]
        for positive in [i for i in best if labels[i] == labels[anchor]][:5]:
            near = [i for i in best if labels[i] != labels[anchor] and 80 * scores[positive] <= 100 * scores[i] <= 100 * scores[positive]]
            wanted += [(ids[anchor], ids[positive], k, ids[i], scores[positive], scores[i]) for k, i in enumerate(near[:5], 1)]
    table = spark.createDataFrame(rows, VECTORS)
    for anchors, strip in ((16_384, 4_000_000), (7, 500)):
        monkeypatch.setattr(hard_negatives, "ANCHORS", anchors)
        monkeypatch.setattr(hard_negatives, "STRIP", strip)
        found = hard_negatives.mine_hard_negatives(table.union(table.limit(3)), F.col("vec_id") % 10 == 0).collect()
        assert sorted(map(tuple, found)) == sorted(wanted)


def test_empty_tables(spark):
    assert periodic_runs.collapse_runs(documents(spark, [])).count() == 0
    assert hard_negatives.mine_hard_negatives(spark.createDataFrame([], VECTORS), F.col("vec_id") % 10 == 0).count() == 0
