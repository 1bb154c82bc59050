"""Hard negatives for contrastive training: rows of another label that score nearly as high as an anchor's positives.

Anchors meet all rows in blocks.  A task holds one block of anchors, lets a
stripe of the rows stream past it and keeps only the best few for each anchor,
so its memory does not depend on the size of the table.  Scores are exact
integers (see ``residue_products``).
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.llm.residue_products import LeftFactor
from cardwatch.llm.texts import arrow_schema, stored, to_batches

# Vectors are scored as whole multiples of 1 / SCALE.
SCALE = 256
# A negative scores at least so many hundredths of its positive, and no more than it.
NEAREST = 80
POSITIVES = NEGATIVES = 5
# Anchors of one task, and scores that are held at once.
ANCHORS, STRIP = 16_384, 4_000_000
# Squared length from which scores might not fit into 64 bits when they are compared.
LONGEST = 2.0**56

LOWEST = np.iinfo(np.int64).min


def whole_vectors(rows: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and ``vector`` in whole numbers of the rows that can take part."""
    numbers = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    # A null, an infinity or no number at all in a vector shows in its length.
    whole = rows.where("vec_id is not null and label is not null").select("vec_id", F.col("label").cast("long").alias("label"), numbers.alias("vector"))
    whole = whole.where(length < LONGEST).withColumn("vector", F.col("vector").cast("array<bigint>"))
    return whole.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")


def _meet(anchors: DataFrame, rows: DataFrame, pick, schema: str) -> DataFrame:
    """Run ``pick(anchors)`` on each block of anchors, then what it returns on every piece of a stripe of the rows.

    Both tables have ``vec_id``, ``label`` and ``vector``; the anchors may have
    more columns.  Stripes grow with the square root of the table, which keeps
    both their number and the partial results they leave small.
    """
    counts = anchors.agg(F.count("*").alias("n")).first().n, rows.agg(F.count("*").alias("n")).first().n
    blocks, stripes = ceil(counts[0] / ANCHORS), ceil((counts[1] / 1000) ** 0.5)
    spread = lambda parts: F.pmod(F.xxhash64("vec_id"), F.lit(max(parts, 1))).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(max(parts, 1) - 1)))
    held = anchors.withColumn("block", spread(blocks)).withColumn("stripe", every(stripes)).withColumn("passing", F.lit(False))
    passing = rows.withColumn("stripe", spread(stripes)).withColumn("block", every(blocks)).withColumn("passing", F.lit(True))
    both = held.unionByName(passing, allowMissingColumns=True)
    out = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unit, gathered, best = None, [], None
        for batch in batches:
            keys = batch.column("block").to_numpy().astype(np.int64) << 32 | batch.column("stripe").to_numpy()
            keys = keys * 2 + batch.column("passing").to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)] if len(keys) else []
            for a, b in zip(cuts, cuts[1:], strict=False):
                part = batch.slice(a, b - a)
                if keys[a] // 2 != unit:
                    if best:
                        yield from to_batches(best.result(), out)
                    unit, gathered, best = keys[a] // 2, [], None
                if keys[a] % 2 == 0:
                    gathered.append(part)
                elif gathered:
                    best = best or pick(pa.Table.from_batches(gathered))
                    best.see(part)
        if best:
            yield from to_batches(best.result(), out)

    return both.repartition("block", "stripe").sortWithinPartitions("block", "stripe", "passing").mapInArrow(run, schema)


def _matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of ``width`` columns; what a shorter one lacks counts as zero."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    sizes = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(sizes), max(width, int(sizes.max(initial=0)))), np.int64)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return matrix


class Best:
    """The best rows of a stripe for each anchor; of equal scores, the smaller ``vec_id`` is better.

    With ``windows``, an anchor brings the scores of its positives, and the best
    negatives of each are kept; without, the best other rows of its own label.
    """

    def __init__(self, anchors: pa.Table, keep: int, windows: bool):
        self.ids, self.labels = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
        self.width = int(max(map(len, anchors["vector"].to_pylist()), default=0))
        self.factor, self.keep = LeftFactor(_matrix(anchors["vector"], self.width)), keep
        self.limits = _matrix(anchors["positives"], 1) if windows else None
        self.listed = anchors["positives"].combine_chunks().value_lengths().to_numpy() if windows else None
        self.found: list[np.ndarray] = []
        self.pending = 0

    def see(self, rows: pa.RecordBatch) -> None:
        order = np.argsort(rows.column("vec_id").to_numpy(), kind="stable")
        ids, labels = rows.column("vec_id").to_numpy()[order], rows.column("label").to_numpy()[order]
        vectors = _matrix(rows.column("vector"), self.width)[order, : self.width]
        if self.limits is None:
            # Only rows of the same label are multiplied at all.
            for label in np.intersect1d(labels, self.labels).tolist():
                at, own = np.flatnonzero(labels == label), np.flatnonzero(self.labels == label)
                for strip in self._strips(own, len(at)):
                    scores = self.factor.times(vectors[at], strip)
                    self._take(strip, 0, scores, ids[at] != self.ids[strip, None], ids[at])
        else:
            for strip in self._strips(np.arange(len(self.ids)), len(ids)):
                scores = self.factor.times(vectors, strip)
                other = labels != self.labels[strip, None]
                for k in range(self.limits.shape[1]):
                    limit = self.limits[strip, k : k + 1]
                    near = other & (scores <= limit) & (100 * scores >= NEAREST * limit) & (self.listed[strip, None] > k)
                    self._take(strip, k, scores, near, ids)

    @staticmethod
    def _strips(anchors: np.ndarray, others: int) -> Iterator[np.ndarray]:
        step = max(1, STRIP // max(others, 1))
        return (anchors[i : i + step] for i in range(0, len(anchors), step))

    def _take(self, anchors: np.ndarray, window: int, scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray) -> None:
        if scores.shape[1] > self.keep and np.count_nonzero(allowed) > self.keep * len(anchors):
            least = np.partition(np.where(allowed, scores, LOWEST), -self.keep, axis=1)[:, -self.keep]
            allowed = allowed & (scores >= least[:, None])
        row, column = np.nonzero(allowed)
        self.found.append(np.stack([anchors[row], np.full(len(row), window), scores[row, column], ids[column]]))
        self.pending += len(row)
        if self.pending > max(1_000_000, 2 * self.keep * len(self.ids)):
            self._reduce()

    def _reduce(self) -> None:
        anchor, window, score, row = np.concatenate([np.empty((4, 0), np.int64), *self.found], axis=1)
        order = np.lexsort((row, -score, window, anchor))
        group = (anchor * POSITIVES + window)[order]
        place = np.arange(len(group)) - np.searchsorted(group, group)
        order = order[place < self.keep]
        self.found = [np.stack([anchor[order], window[order], score[order], row[order]])]
        self.pending = 0

    def result(self) -> tuple[np.ndarray, ...]:
        self._reduce()
        anchor, window, score, row = self.found[0]
        return self.ids[anchor], window, score, row


def _first(found: DataFrame, keep: int) -> DataFrame:
    """The best rows over all stripes, ranked from 1."""
    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "row_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    ``rows`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` is a
    condition on ``vec_id``.  An anchor's positives are the rows of its label with the highest
    inner products, its negatives rows of other labels that score 80 to 100
    percent of the positive.  Rows without a label, without a vector or with a
    component that is null or no finite number take no part, nor do vectors
    longer than a million; what a shorter vector lacks counts as zero.  Of rows
    that share a ``vec_id`` the smallest label and vector count.  Equal scores
    go by ``vec_id``.  Anchors without a positive or negative have no row; other
    columns are not read.
    """
    schema = "anchor_id long, place long, score long, row_id long"
    vectors = stored(whole_vectors(rows), "vectors")
    anchors = vectors.where(is_anchor)
    positives = _first(_meet(anchors, vectors, lambda t: Best(t, POSITIVES, False), schema), POSITIVES)
    positives = stored(positives.select("anchor_id", "rank", F.col("row_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    ranked = F.transform(F.array_sort(F.collect_list(F.struct("rank", "positive_score"))), lambda p: p["positive_score"])
    limits = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(ranked.alias("positives"))
    found = _first(_meet(anchors.join(limits, "vec_id"), vectors, lambda t: Best(t, NEGATIVES, True), schema), NEGATIVES)
    negatives = found.select("anchor_id", (F.col("place") + 1).alias("_positive"), "rank", F.col("row_id").alias("negative_id"), F.col("score").alias("negative_score"))
    return negatives.join(positives.withColumnRenamed("rank", "_positive"), ["anchor_id", "_positive"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
