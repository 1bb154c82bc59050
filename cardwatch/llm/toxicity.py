"""Toxicity scores from a character n-gram linear classifier.

Each n-gram counts once per text and is scaled by its naive Bayes log-count
ratio: how much more often toxic texts contain it than others.  A logistic
regression on the scaled features is fitted on a bounded labelled sample;
scoring reads every whole text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.labelled import held_out, labelled_sample
from cardwatch.llm.texts import filter_texts, map_texts, read_corpus_table

ORDERS = (3, 4, 5, 6)
# The fit looks at this many labelled texts at most and keeps this many n-grams.
SAMPLE, FEATURES = 6_000, 5_000
LEAST_TEXTS = 4
TOXIC_FROM = 0.7
_BITS = 22


def ngram_hashes(text: str) -> np.ndarray:
    """64-bit hashes of all character n-grams of the lower-cased text, repeats included; the text's ends count as blanks."""
    chars = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    out, total = [], chars * np.uint64(0x9E3779B97F4A7C15)
    for n in range(2, max(ORDERS) + 1):
        if len(chars) < n:
            break
        total = total[: len(chars) - n + 1] * np.uint64(0x100000001B3) + chars[n - 1 :] * np.uint64(0xD6E8FEB86659FD93)
        if n in ORDERS:
            out.append((total ^ (total >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9))
    return np.concatenate(out) if out else np.empty(0, np.uint64)


@dataclass(frozen=True)
class ToxicityModel:
    """Hashes of the kept n-grams in ascending order with the weight of each, and the score of a text without any."""

    hashes: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: list[str]) -> np.ndarray:
        seen = np.zeros(1 << _BITS, bool)
        seen[self.hashes >> np.uint64(64 - _BITS)] = True
        scores = np.full(len(texts), self.bias)
        for i, text in enumerate(texts):
            found = known_ngrams(ngram_hashes(text), self.hashes, seen)
            scores[i] += self.weights[found].sum()
        return sigmoid(scores)


def known_ngrams(hashes: np.ndarray, known: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Places in ``known`` of the distinct n-grams of a text; ``seen`` rules out most others by their first bits."""
    hashes = np.unique(hashes[seen[hashes >> np.uint64(64 - _BITS)]])
    at = np.minimum(np.searchsorted(known, hashes), max(len(known) - 1, 0))
    return at[known[at] == hashes] if len(known) else at[:0]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _choose(texts: list[str], toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams that tell the classes apart best, and their log-count ratios."""
    counts = np.zeros((2, 1 << _BITS), np.int32)
    for text, label in zip(texts, toxic.tolist(), strict=True):
        counts[label, np.unique(ngram_hashes(text) >> np.uint64(64 - _BITS))] += 1
    seen = _distance(counts, toxic) > 0
    seen[np.argsort(-_distance(counts, toxic), kind="stable")[4 * FEATURES :]] = False
    kept = [np.unique(h[seen[h >> np.uint64(64 - _BITS)]]) for h in map(ngram_hashes, texts)]
    labels = np.repeat(toxic, [len(k) for k in kept])
    hashes, at = np.unique(np.concatenate([*kept, np.empty(0, np.uint64)]), return_inverse=True)
    counts = np.stack([np.bincount(at[labels == c], minlength=len(hashes)) for c in (0, 1)])
    best = np.sort(np.argsort(-_distance(counts, toxic), kind="stable")[:FEATURES])
    best = best[counts[:, best].sum(0) >= LEAST_TEXTS]
    return hashes[best], _log_count_ratio(counts[:, best], toxic)


def _log_count_ratio(counts: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    totals = np.array([(toxic == 0).sum(), (toxic == 1).sum()])[:, None]
    share = (counts + 1) / (totals + 2)
    return np.log(share[1] / share[0])


def _distance(counts: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Log-count ratio weighted with how sure the counts make it."""
    return np.abs(_log_count_ratio(counts, toxic)) * np.sqrt(counts.sum(0)) * (counts.sum(0) >= LEAST_TEXTS)


def fit(texts: list[str], toxic: np.ndarray, steps: int = 150, penalty: float = 1e-4) -> ToxicityModel:
    """Fit on whole texts; with labels of one kind only, every text gets that kind's share as its score."""
    share = (toxic.sum() + 0.5) / (len(toxic) + 1)
    if len(set(toxic.tolist())) < 2:
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0), float(np.log(share / (1 - share))))
    hashes, ratio = _choose(texts, toxic)
    seen = np.zeros(1 << _BITS, bool)
    seen[hashes >> np.uint64(64 - _BITS)] = True
    rows = [known_ngrams(ngram_hashes(t), hashes, seen) for t in texts]
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    column = np.concatenate(rows)
    scale = ratio[column]
    # Full-batch logistic regression with adaptive steps; the features are sparse, so sums run over the present n-grams only.
    w = np.zeros(len(hashes) + 1)
    w[-1] = np.log(share / (1 - share))
    first, second = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        error = sigmoid(np.bincount(row, w[column] * scale, len(rows)) + w[-1]) - toxic
        slope = np.append(np.bincount(column, error[row] * scale, len(hashes)), error.sum()) / len(rows)
        slope[:-1] += penalty * w[:-1]
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        w -= 0.04 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return ToxicityModel(hashes, w[:-1] * ratio, float(w[-1]))


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` from 0 to 1 and ``predicted`` (1: toxic) of every row.

    Null and empty texts are scored like a text without any telling n-gram;
    repeated rows are scored row by row; other columns are not read.
    """

    def make():
        def score(ids, texts):
            scores = model.score(texts)
            return ids, scores, (scores >= TOXIC_FROM).astype(np.int32)

        return score

    return map_texts(docs, ["doc_id", "text"], make, "doc_id long, score double, predicted int")


def without_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows, with all their columns, that are not predicted to be toxic."""
    return filter_texts(docs, lambda: lambda texts: model.score(texts) < TOXIC_FROM)


def train_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on labelled documents; every third one by the checksum of its id stays out, for measuring."""
    texts, toxic = labelled_sample(docs, labels.where(~held_out(F.col("doc_id"), 3, 1)), "toxic", SAMPLE)
    return fit(texts, toxic)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, with a mark on those that the fit never saw."""
    docs = read_corpus_table(spark, folder, "documents")
    scores = toxicity_scores(docs, train_toxicity(docs, read_corpus_table(spark, folder, "labels")))
    return scores.select("doc_id", held_out(F.col("doc_id"), 3, 1).alias("held_out"), "score", "predicted")
