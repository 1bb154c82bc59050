"""Exact de-duplication against a stored index of text digests.

The index is a table bucketed and sorted by digest.  New texts are reduced to
one row per digest, matched with the index by a sort-merge anti-join that reads
the index without shuffling it, and only unseen digests are appended.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.texts import read_corpus_table, stored
from cardwatch.plans.settings import checkpoint_dir

BUCKETS = 64


class DigestIndex:
    """Digests of all texts accepted so far with the document that stands for each.

    ``path`` is a folder on shared storage; opening it again, also in another
    session, continues the same index.  ``buckets`` must stay the same for one index.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = BUCKETS):
        self.spark, self.path, self.buckets = spark, path, buckets
        self.table = f"digests_{uuid.uuid5(uuid.NAMESPACE_URL, path).hex}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'"
        )

    def read(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, digests: DataFrame) -> None:
        """Append the digests (one row each) that the index does not hold yet; adding the same rows again changes nothing."""
        unseen = digests.select("digest", "keep_id").join(self.read().hint("merge"), "digest", "left_anti")
        # Written aside first: a table cannot be read and appended to in one job.
        stored(unseen, "unseen-digests").repartition(self.buckets, "digest").write.insertInto(self.table)
        self.spark.catalog.refreshTable(self.table)


def mark_copies(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Add the texts to the index and say for each document which one stands for its text.

    Texts are equal when all their characters are; a null text counts as empty.
    Among equal new texts the largest ``doc_id`` stays, unless the index already
    holds the text.  ``group_size`` counts the equal texts of this call.  Rows
    that repeat a ``doc_id`` share its fate.  Other columns are not read.
    """
    digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
    digests = stored(docs.select("doc_id", digest.alias("digest")), "digests")
    groups = stored(digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")), "digest-groups")
    index.add(groups)
    # Stored, so that the join below shuffles both sides and Spark can split a digest with very many copies.
    chosen = stored(groups.drop("keep_id").join(index.read(), "digest"), "chosen-digests")
    return digests.join(chosen, "digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def new_index(spark: SparkSession) -> DigestIndex:
    """An empty index for one run."""
    return DigestIndex(spark, f"{checkpoint_dir(spark)}/digest-index-{uuid.uuid4().hex}")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, whether it stays and which document stands for its text."""
    return mark_copies(read_corpus_table(spark, folder, "documents"), new_index(spark))
