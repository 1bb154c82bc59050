"""Near-duplicate documents by two-word shingles, found with tensored MinHash tables.

Two small collections of half keys are computed for each text, and every pair
of them, one of each collection, is the key of a table.  So 96 tables cost only
52 minimum hashes, and similar texts share a key if they agree on one half key
of each collection.

In every table bucket the smallest document leads: all others are compared with
it on their full shingle sets.  That settles copies of one text, however many
fill a bucket.  Where a bucket still holds several groups, the members of
different groups are compared, in pairs of blocks.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.blocks import between_groups, in_blocks, link_texts, map_units, tie_signatures
from cardwatch.llm.components import connected_components
from cardwatch.llm.texts import BLANKS, map_texts, read_corpus_table, shingle_sets, stored

SHINGLE = 2
# Linked texts share at least so many hundredths of all their shingles.
SIMILAR = 80
# Half keys of the two collections, and the minimum hashes in each half key.
HALVES, WIDTHS = (8, 12), (2, 3)
_FACTORS = np.random.default_rng(11).integers(1, 2**63, HALVES[0] * WIDTHS[0] + HALVES[1] * WIDTHS[1], dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _shingles(texts: list[str]) -> list[np.ndarray]:
    return shingle_sets(texts, SHINGLE, BLANKS)


def half_keys(shingles: np.ndarray) -> bytes:
    """The minimum hashes of both collections, 16 bits each; those of a half key follow each other."""
    least = np.full(len(_FACTORS), ~np.uint64(0))
    for start in range(0, len(shingles), 4096):
        least = np.minimum(least, (shingles[start : start + 4096, None] * _FACTORS).min(0))
    # Minima are small numbers, so their first bits say little; mixing spreads the information.
    least = (least ^ (least >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return (least >> np.uint64(48)).astype(">u2").tobytes()


def _signed(docs: DataFrame) -> DataFrame:
    """Each document with the size and digest of its shingle set and its half keys as signature (both null without words)."""

    def make():
        def sign(ids, texts):
            sets = _shingles(texts)
            digests = [blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
            return ids, [len(s) for s in sets], digests, [half_keys(s) if len(s) else None for s in sets]

        return sign

    return map_texts(docs, ["doc_id", "text"], make, "doc_id long, n_shingles long, shingles binary, signature binary")


def _table_keys(sets: DataFrame) -> DataFrame:
    """``key`` and ``doc_id``: each text in the tables of all pairs of half keys.

    Sets of fewer than four shingles are similar only to equal ones, which take part once, and stay out.
    """
    tables = F.explode(F.sequence(F.lit(0), F.lit(HALVES[0] * HALVES[1] - 1))).alias("table")
    first = F.expr(f"substring(signature, 1 + {2 * WIDTHS[0]} * (table div {HALVES[1]}), {2 * WIDTHS[0]})")
    second = F.expr(f"substring(signature, {1 + 2 * WIDTHS[0] * HALVES[0]} + {2 * WIDTHS[1]} * (table % {HALVES[1]}), {2 * WIDTHS[1]})")
    return sets.where("n_shingles > 3").select("doc_id", "signature", tables).select(F.xxhash64("table", first, second).alias("key"), "doc_id")


def _similar_pairs(pairs: DataFrame, sets: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) whose shingle sets are similar.  Sizes and half keys rule most others out before texts are read."""
    of = lambda table, side: table.select(*[F.col(c).alias(side if c == "doc_id" else f"{c}_{side}") for c in table.columns])
    sets = sets.select("doc_id", "n_shingles", "signature")
    sized = pairs.join(of(sets, "a"), "a").join(of(sets, "b"), "b")
    sized = sized.where(F.least("n_shingles_a", "n_shingles_b") * 100 >= F.greatest("n_shingles_a", "n_shingles_b") * SIMILAR)

    def promising(batches):
        expected = SIMILAR / 100
        # Five standard deviations below what similar sets agree on.
        least = len(_FACTORS) * (expected - 5 * (expected * (1 - expected) / len(_FACTORS)) ** 0.5)
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(f"signature_{side}").to_pylist()), np.uint16).reshape(-1, len(_FACTORS)) for side in "ab")
            yield batch.select(["a", "b"]).filter(pa.array((a == b).sum(1) >= least))

    def similar(batches):
        leader, known = None, None
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                sets_a = _shingles(part.column("text_a").to_pylist())
                keep = []
                for own, b, row in zip(sets_a, part.column("b").to_pylist(), range(part.num_rows), strict=True):
                    if b != leader:
                        leader, known = b, _shingles([part.column("text_b")[row].as_py()])[0]
                    common = len(np.intersect1d(own, known, assume_unique=True))
                    keep.append(100 * common >= SIMILAR * (len(own) + len(known) - common))
                yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    # Stored, so that the joins below know how few pairs are left.
    likely = stored(sized.select("a", "b", "signature_a", "signature_b").mapInArrow(promising, "a long, b long"), "likely-pairs")
    both = likely.join(of(texts, "a"), "a").join(of(texts, "b"), "b")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(similar, "a long, b long")


def reworded_copies(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every document.

    Documents are linked when at least 0.8 of their distinct two-word shingles
    are common; words are what white space parts, and A-Z equals a-z.  Linked
    documents, also through others, form a component, named by its smallest
    ``doc_id``, which is the document that stays.  A text of one word is one
    shingle; a null text or one without words has none and no links.  Rows that
    repeat a ``doc_id`` with its text share its fate; other columns are not read.
    """
    signed = stored(_signed(docs), "half-keys")
    sets = signed.where("shingles is not null").groupBy("shingles").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature"))
    sets = stored(sets, "shingle-sets")
    texts = docs.select("doc_id", "text")

    keys = _table_keys(sets)
    leaders = stored(keys.groupBy("key").agg(F.min("doc_id").alias("leader"), F.count("*").alias("n")).where("n > 1").drop("n"), "leaders")
    members = stored(keys.join(leaders, "key").where("doc_id != leader"), "members")
    links = stored(_similar_pairs(members.select(F.col("doc_id").alias("a"), F.col("leader").alias("b")).distinct(), sets, texts), "links")

    groups = connected_components(links).withColumnRenamed("node", "doc_id")
    placed = members.join(groups, "doc_id", "left").select("key", "doc_id", F.coalesce("root", "doc_id").alias("root"))
    ties = map_units(between_groups(placed, "key").join(sets.select("doc_id", "signature"), "doc_id"), tie_signatures(SIMILAR / 100), "a long, b long")
    tied = connected_components(ties)
    tied = stored(tied.unionByName(tied.select(F.col("root").alias("node"), "root").distinct()), "tied-groups")
    clusters = groups.join(tied.select(F.col("node").alias("root"), F.col("root").alias("cluster")), "root").select(F.col("doc_id").alias("node"), F.col("cluster").alias("root"))
    links = stored(links.unionByName(_links_within(tied.unionByName(clusters), texts)), "links")

    groups = connected_components(links).withColumnRenamed("node", "doc_id")
    resolved = sets.join(groups, "doc_id", "left").select("shingles", F.coalesce("root", "doc_id").alias("component_id"))
    component = F.coalesce("component_id", "doc_id")
    return signed.join(stored(resolved, "shingle-groups"), "shingles", "left").select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))


def _links_within(clusters: DataFrame, texts: DataFrame) -> DataFrame:
    """Links between the texts of each cluster (``node`` and ``root``), enough of them to connect what is similar."""
    clusters = stored(clusters, "clusters").withColumnRenamed("node", "doc_id")
    sizes = stored(clusters.groupBy("root").agg(F.count("*").alias("size")), "cluster-sizes")
    candidates = in_blocks(clusters, sizes, "root").withColumn("copies", F.lit(1).cast("long")).join(texts, "doc_id")
    found = map_units(candidates, link_texts(SIMILAR / 100, _shingles), "a long, b long, n long")
    return found.where("a != b").select("a", "b")


def document_reworded_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of reworded copies that every document belongs to."""
    return reworded_copies(read_corpus_table(spark, folder, "documents"))
