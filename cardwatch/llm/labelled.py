"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold, by the CRC-32 checksum of its id as text, that is kept for measuring."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, limit: int) -> tuple[list[str], np.ndarray]:
    """Whole texts and labels of at most ``limit`` labelled documents, the same ones on every run.

    The ids are chosen first (by a hash, so from all over the table) and only
    that bounded list is sent to the scan of the texts.  Rows without a label are left out.
    """
    chosen = labels.where(F.col(label).isNotNull()).select(F.col("doc_id").alias("_id"), F.col(label).cast("int").alias("_label"))
    chosen = chosen.orderBy(F.xxhash64("_id"), "_id", "_label").limit(limit)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).select("doc_id", "text", "_label")
    rows = sorted(((r.doc_id, r.text or "", r._label) for r in rows.collect()))
    return [text for _, text, _ in rows], np.array([value for *_, value in rows], np.int64)
