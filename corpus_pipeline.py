"""From raw documents to packed training sequences: the stages of the corpus pipeline in their order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm import decontamination, exact_duplicates, near_duplicates, packing, token_counts, toxicity
from cardwatch.llm.texts import read_corpus_table, stored


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number of its own for each row: a ``doc_id`` may be null, repeated or shared by different texts."""
    return stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")


def _by_row(rows: DataFrame) -> DataFrame:
    return rows.select(F.col("_row").alias("doc_id"), "text")


def _one_of_each(rows: DataFrame, marked: DataFrame, group: str, order: Column) -> DataFrame:
    """The row with the largest ``order`` of each ``group``; ``marked`` names rows by their number."""
    groups = marked.select(F.col("doc_id").alias("_row"), F.col(group).alias("_group"))
    ranked = rows.select("_row", order.alias("_order")).join(groups, "_row")
    chosen = ranked.groupBy("_group").agg(F.max(F.struct("_order", "_row"))["_row"].alias("_row"))
    return rows.join(chosen, "_row", "left_semi").drop("_row")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    model = toxicity.train_toxicity(read_corpus_table(spark, sf_dir, "documents"), read_corpus_table(spark, sf_dir, "labels"))
    return toxicity.without_toxic(docs, model)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of equal texts, that with the largest ``doc_id``."""
    rows = _numbered(docs)
    marked = exact_duplicates.mark_copies(_by_row(rows), exact_duplicates.new_index(spark))
    return _one_of_each(rows, marked, "keep_id", F.col("doc_id"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of similar texts, that with the smallest ``doc_id``."""
    rows = _numbered(docs)
    # The complement turns the order of the ids round and leaves nulls last.
    return _one_of_each(rows, near_duplicates.near_duplicates(_by_row(rows)), "class_id", F.bitwise_not("doc_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that quote no benchmark item; what surrounds a quoted item often discusses it, so the whole text goes."""
    return decontamination.without_benchmark_passages(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of each piece of a document in the training sequences."""
    return packing.pack_documents(docs, token_counts.vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder; each result is written and read again by the next stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
