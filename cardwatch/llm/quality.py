"""Quality scores from histogram gradient-boosted trees over statistics of each document."""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.labelled import held_out, labelled_sample
from cardwatch.llm.texts import map_texts, read_corpus_table
from cardwatch.llm.toxicity import sigmoid

# The fit looks at this many labelled texts at most.
SAMPLE = 6_000
GOOD_FROM = 0.3
TREES, DEPTH, BINS, STEP = 80, 4, 64, 0.15

# Bytes by kind: lower case, upper case, digits, blanks, line feeds, sentence marks, other signs, parts of other letters.
_KINDS = np.full(256, 6)
_KINDS[97:123], _KINDS[65:91], _KINDS[48:58], _KINDS[128:] = 0, 1, 2, 7
_KINDS[[32, 9]], _KINDS[10], _KINDS[[ord(c) for c in ".,;:?'\"-"]] = 3, 4, 5


def statistics(text: str) -> list[float]:
    """Shares of character kinds, word lengths, repetition of words and lines, and size."""
    raw = np.frombuffer(text.encode(), np.uint8)
    kinds = np.bincount(_KINDS[raw], minlength=8) / max(len(raw), 1)
    words, lines = text.split(), text.split("\n")
    n = max(len(words), 1)
    most = np.bincount(raw, minlength=256)[_KINDS == 6].max() / max(len(raw), 1)
    return [
        *kinds,
        most,
        np.log1p(len(text)),
        len(text) / n,
        max(map(len, words), default=0),
        len(set(words)) / n,
        sum(map(eq, words, words[1:])) / n,
        sum(map(eq, words, words[2:])) / n,
        sum(map(len, lines)) / len(lines),
        len(set(lines)) / len(lines),
        sum(map(str.isupper, words)) / n,
        sum(map(str.isalpha, words)) / n,
        sum(w[-1] in ".!?" for w in words) / n,
    ]


@dataclass(frozen=True)
class BoostedTrees:
    """Complete trees as arrays: row t holds the inner nodes of tree t level by level, then its leaves."""

    feature: np.ndarray
    limit: np.ndarray
    leaf: np.ndarray
    start: float

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Walk all rows through all trees at once, one level at a time."""
        node = np.zeros((len(x), len(self.feature)), np.int64)
        tree, row = np.arange(len(self.feature))[None], np.arange(len(x))[:, None]
        for _ in range(DEPTH):
            node = 2 * node + 1 + (x[row, self.feature[tree, node]] > self.limit[tree, node])
        return sigmoid(self.start + self.leaf[tree, node - (2**DEPTH - 1)].sum(1))


def fit_trees(x: np.ndarray, y: np.ndarray, weight: float = 1.0) -> BoostedTrees:
    """Boost trees on the logistic loss; splits are chosen on histograms of at most ``BINS`` values per column.

    ``weight`` is added to the curvature of each leaf and keeps small leaves modest.
    """
    share = (y.sum() + 0.5) / (len(y) + 1)
    start = float(np.log(share / (1 - share)))
    columns = x.shape[1]
    edges = [np.unique(np.quantile(x[:, c], np.linspace(0, 1, BINS + 1)[1:-1])) if len(x) else np.zeros(1) for c in range(columns)]
    binned = np.stack([np.searchsorted(e, x[:, c], side="left") for c, e in enumerate(edges)], 1)
    inner = 2**DEPTH - 1
    feature, limit, leaf = np.zeros((TREES, inner), np.int64), np.full((TREES, inner), np.inf), np.zeros((TREES, inner + 1))
    flat = binned + np.arange(columns) * BINS
    margin = np.full(len(y), start)
    for t in range(TREES):
        p = sigmoid(margin)
        slope, bend = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        for depth in range(DEPTH):
            width, first = 2**depth, 2**depth - 1
            cell = ((node - first)[:, None] * columns * BINS + flat).ravel()
            g, h = (np.bincount(cell, np.repeat(v, columns), width * columns * BINS).reshape(width, columns, BINS) for v in (slope, bend))
            left_g, left_h = g.cumsum(2), h.cumsum(2)
            all_g, all_h = left_g[:, :, -1:], left_h[:, :, -1:]
            gain = left_g**2 / (left_h + weight) + (all_g - left_g) ** 2 / (all_h - left_h + weight) - all_g**2 / (all_h + weight)
            for k in range(width):
                c, b = divmod(int(gain[k].argmax()), BINS)
                if gain[k, c, b] > 1e-6 and b < len(edges[c]):
                    feature[t, first + k], limit[t, first + k] = c, edges[c][b]
            node = 2 * node + 1 + (x[np.arange(len(x)), feature[t, node]] > limit[t, node])
        at = node - inner
        leaf[t] = STEP * np.bincount(at, slope, inner + 1) / (np.bincount(at, bend, inner + 1) + weight)
        margin += leaf[t, at]
    return BoostedTrees(feature, limit, leaf, start)


def quality_scores(docs: DataFrame, model: BoostedTrees) -> DataFrame:
    """``doc_id``, ``score`` from 0 to 1 and ``predicted`` (1: good) of every row.

    Null and empty texts are scored by their statistics, all zero; repeated
    rows are scored row by row; other columns are not read.
    """

    def make():
        def score(ids, texts):
            scores = model.predict(np.array([statistics(t) for t in texts]))
            return ids, scores, (scores >= GOOD_FROM).astype(np.int32)

        return score

    return map_texts(docs, ["doc_id", "text"], make, "doc_id long, score double, predicted int")


def train_quality(docs: DataFrame, labels: DataFrame) -> BoostedTrees:
    """Fit on labelled documents; every fifth one by the checksum of its id stays out, for measuring."""
    texts, good = labelled_sample(docs, labels.where(~held_out(F.col("doc_id"), 5, 0)), "quality", SAMPLE)
    return fit_trees(np.array([statistics(t) for t in texts]).reshape(len(texts), -1 if texts else len(statistics(""))), good)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, with a mark on those that the fit never saw."""
    docs = read_corpus_table(spark, folder, "documents")
    scores = quality_scores(docs, train_quality(docs, read_corpus_table(spark, folder, "labels")))
    return scores.select("doc_id", held_out(F.col("doc_id"), 5, 0).alias("held_out"), "score", "predicted")
