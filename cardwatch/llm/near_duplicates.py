"""Near-duplicate documents: a join on the Jaccard similarity of five-word shingles.

A MinHash LSH forest proposes partners.  In each of several trees a document has
a label of minimum hashes; the labels are kept in sorted order, where every
branch of the tree is a run of equal prefixes.  Documents meet first where whole
labels agree, then where ever shorter prefixes do, and only branches that still
hold different groups are compared again.  Prefixes get shorter until a link
right at the limit would hardly be missed and the last step gave hardly any more
texts their first partner.  Signatures drop chance meetings, what is left forms small
candidate clusters, and there every pair is verified on the exact shingle sets.
Texts with equal shingle sets take part once.  Large branches and clusters are
dealt out as pairs of blocks, so no task depends on the size of a group.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.blocks import in_blocks, link, link_texts, map_units, smallest
from cardwatch.llm.components import connected_components
from cardwatch.llm.texts import map_texts, read_corpus_table, shingle_sets, stored

SHINGLE, SIMILAR = 5, 0.8
# Trees, the minimum hashes of a label, and the shortest prefix with which documents still meet.
TREES, LABEL, SHORTEST = 20, 7, 4
TARGET_RECALL = 0.9995

_RANDOM = np.random.default_rng(7)
_FACTORS = _RANDOM.integers(1, 2**63, TREES * LABEL, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def expected_recall(length: int, similarity: float = SIMILAR) -> float:
    """The chance that two documents of this similarity share a prefix of ``length`` hashes in at least one tree."""
    return 1 - (1 - similarity**length) ** TREES


def signature(shingles: np.ndarray) -> bytes:
    """The minimum hashes of all trees, shortened to 16 bits each."""
    least = np.full(len(_FACTORS), ~np.uint64(0))
    for start in range(0, len(shingles), 4096):
        least = np.minimum(least, (shingles[start : start + 4096, None] * _FACTORS).min(0))
    # Minima are small numbers, so their first bits say little; mixing spreads the information.
    least = (least ^ (least >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return (least >> np.uint64(48)).astype(">u2").tobytes()


def _signatures(docs: DataFrame) -> DataFrame:
    """Each text with a digest of its shingle set and its signature (both null without words)."""

    def make():
        def sign(ids, texts):
            sets = shingle_sets(texts, SHINGLE)
            digests = [blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
            return ids, digests, [signature(s) if len(s) else None for s in sets]

        return sign

    return map_texts(docs, ["doc_id", "text"], make, "doc_id long, shingles binary, signature binary")


def _forest(sets: DataFrame) -> DataFrame:
    """``tree``, ``label`` and ``doc_id`` in sorted order, without texts that are alone in their branch at the shortest prefix."""
    trees = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree")
    labels = sets.select("doc_id", "signature", trees).select("tree", F.substring("signature", F.col("tree") * 2 * LABEL + 1, F.lit(2 * LABEL)).alias("label"), "doc_id")
    labels = labels.withColumn("prefix", _prefix(SHORTEST))
    shared = stored(labels.groupBy("prefix").agg(F.count("*").alias("size")).where("size > 1").select("prefix"), "shared-branches")
    order = ["tree", "label", "doc_id"]
    return stored(labels.join(shared, "prefix", "left_semi").select(order).repartitionByRange(*order).sortWithinPartitions(*order), "sorted-labels")


def _prefix(length: int) -> Column:
    return F.xxhash64("tree", F.substring("label", 1, 2 * length))


def _tie_groups(table: pa.Table) -> tuple[np.ndarray, ...]:
    """Ties the groups (``root``) of documents whose signatures agree nearly as much as those of similar texts.

    ``first`` marks a text without a partner so far (``alone``) that agrees with another one as similar texts do on average.
    """
    known, alone = table["root"].to_numpy(), table["alone"].to_numpy()
    marks = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint16).reshape(len(known), -1)
    width = marks.shape[1]
    # Four standard deviations below what similar texts agree on.
    least = width * (SIMILAR - 4 * (SIMILAR * (1 - SIMILAR) / width) ** 0.5)
    near = np.zeros(len(known), bool)

    def partners():
        for i in range(len(known) - 1):
            agreeing = (marks[i + 1 :] == marks[i]).sum(1)
            close = i + 1 + np.flatnonzero(agreeing >= SIMILAR * width)
            near[close] = True
            near[i] |= len(close) > 0
            yield i, i + 1 + np.flatnonzero(agreeing >= least)

    roots, group = np.unique(known, return_inverse=True)
    tied, first = np.empty_like(roots), np.zeros(len(roots), bool)
    tied[group] = smallest(known, link(group.copy(), partners()))
    np.logical_or.at(first, group, near & alone)
    changed = roots != tied
    return roots[changed], tied[changed], first[changed]


def _candidate_clusters(sets: DataFrame) -> DataFrame:
    """``node`` and ``root`` of texts that may be linked, directly or through others.

    Between two steps a text belongs to its smallest partner so far.  That does
    not unite all of a cluster yet, but it spares most branches a second look;
    the ties of all steps are followed to their ends once, after the last one.
    """
    forest, signatures = _forest(sets), sets.select("doc_id", "signature")
    ties = sets.sparkSession.createDataFrame([], "a long, b long")
    found = 0
    for length in range(LABEL, SHORTEST - 1, -1):
        known = ties.unionByName(ties.select(F.col("b").alias("a"), "b")).groupBy(F.col("a").alias("doc_id")).agg(F.min("b").alias("root"))
        members = forest.select(_prefix(length).alias("prefix"), "doc_id").join(known, "doc_id", "left")
        members = stored(members.select("prefix", "doc_id", F.coalesce("root", "doc_id").alias("root"), F.col("root").isNull().alias("alone")), "members")
        branches = members.groupBy("prefix").agg(F.count("*").alias("size"), F.min("root").alias("least"), F.max("root").alias("most"))
        mixed = stored(branches.where("least < most").select("prefix", "size"), "mixed-branches")
        compared = in_blocks(members, mixed, "prefix").join(signatures, "doc_id")
        new = stored(map_units(compared, _tie_groups, "a long, b long, first boolean"), "ties")
        gained = new.where("first").agg(F.count_distinct("a")).first()[0]
        found += gained
        ties = ties.unionByName(new.select("a", "b"))
        if expected_recall(length) >= TARGET_RECALL and gained <= (1 - TARGET_RECALL) * found:
            break
    return connected_components(ties)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``class_id``, ``n_links`` and ``kept`` of every document.

    Documents are linked when at least 0.8 of their five-word shingles are
    common.  ``n_links`` counts all documents linked to this one; linked
    documents, also through others, form a class, named by its smallest
    ``doc_id``, which is the document that stays.  A text of fewer than five
    words is one shingle; a null text or one without words has no links.  Rows
    that repeat a ``doc_id`` with its text count as copies.  Other columns are not read.
    """
    signed = stored(_signatures(docs), "signatures")
    sets = signed.where("shingles is not null").groupBy("shingles").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.first("signature").alias("signature"))
    sets = stored(sets, "shingle-sets")

    clusters = _candidate_clusters(sets)
    roots = clusters.select("root").distinct()
    clusters = stored(clusters.unionByName(roots.select(F.col("root").alias("node"), "root")), "clusters").withColumnRenamed("node", "doc_id")
    sizes = stored(clusters.groupBy("root").agg(F.count("*").alias("size")), "cluster-sizes")
    candidates = in_blocks(clusters, sizes, "root").join(sets.select("doc_id", "copies"), "doc_id").join(docs.select("doc_id", "text"), "doc_id")
    links = stored(map_units(candidates, link_texts(SIMILAR, lambda texts: shingle_sets(texts, SHINGLE)), "doc_id long, least long, links long"), "links")

    classes = connected_components(links.select(F.col("doc_id").alias("a"), F.col("least").alias("b")))
    counted = links.groupBy("doc_id").agg(F.sum("links").alias("links"))
    resolved = sets.select("shingles", "doc_id", "copies").join(counted, "doc_id", "left").join(classes.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    resolved = stored(
        resolved.select("shingles", F.coalesce("root", "doc_id").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")),
        "shingle-classes",
    )
    class_id = F.coalesce("class_id", "doc_id")
    return signed.select("doc_id", "shingles").join(resolved, "shingles", "left").select(
        "doc_id", class_id.alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"), (class_id == F.col("doc_id")).alias("kept")
    )


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document and its number of links."""
    return near_duplicates(read_corpus_table(spark, folder, "documents"))
