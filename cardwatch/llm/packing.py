"""Best-fit packing of tokenised documents into training sequences of fixed length.

The pieces are dealt out evenly first, so that each leaf sees the lengths of
the whole corpus, however its files are sorted.  Leaves pack their own pieces
best-fit decreasing.  Nearly full sequences are final; the emptiest ones travel up a tree of ever fewer groups, where they
are packed again as single items.  A group receives a bounded number of items,
so no task ever sees the whole corpus; what is not passed up stays as it is.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.byte_pairs import BytePairs, TextEncoder
from cardwatch.llm.texts import map_texts, read_corpus_table, stored
from cardwatch.llm.token_counts import vocabulary

SEQUENCE = 2048
# Id written after each document.
END_OF_DOCUMENT = 0
# Most pieces packed together at a leaf, groups that meet at a node of the tree, and sequences a node passes up.
LEAF_PIECES, FAN_IN, PASSED_UP = 250_000, 8, 1000
# Sequences with at most this share of room are final at once.
NEARLY_FULL = 0.002


def token_pieces(docs: DataFrame, pairs: BytePairs, size: int = SEQUENCE, keep_ids: bool = False) -> DataFrame:
    """Tokenise documents and cut those longer than ``size``; only the first piece of a document may then be shorter.

    A null or empty text is a document of one id, the end mark.  ``keep_ids``
    adds the ids themselves as little-endian 32-bit integers.
    """

    def make():
        encoder = TextEncoder(pairs)

        def cut(doc_ids, texts):
            ids, counts = encoder.encode(texts)
            out = []
            for doc, part in zip(doc_ids, np.split(ids, np.cumsum(counts)[:-1]), strict=True):
                raw = np.append(part, END_OF_DOCUMENT).astype("<u4").tobytes()
                total = len(raw) // 4
                edges = [0, *range(total % size or size, total + 1, size)] if total > size else [0, total]
                for k, (a, b) in enumerate(zip(edges, edges[1:], strict=False)):
                    own = raw[4 * a : 4 * b]
                    out.append((doc, k, a, b - a, zlib.crc32(own), own if keep_ids else None))
            return list(zip(*out, strict=True))[: 6 if keep_ids else 5]

        return cut

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * keep_ids
    return map_texts(docs, ["doc_id", "text"], make, schema)


def best_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit decreasing: the bin and the offset of each item, and how full each bin is.

    Open bins are listed by their room; the set bits of one integer name the
    rooms in use, so the tightest bin that fits takes constant time to find.
    """
    by_room: list[list[int]] = [[] for _ in range(size + 1)]
    rooms, room_of = 0, []
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    order = np.argsort(-lengths, kind="stable")
    for i, length in zip(order.tolist(), lengths[order].tolist(), strict=True):
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            at, room = len(room_of), size
            room_of.append(size)
        bins[i], offsets[i] = at, size - room
        room -= length
        room_of[at] = room
        if room:
            by_room[room].append(at)
            rooms |= 1 << room
    return bins, offsets, size - np.array(room_of, np.int64)


def _emptiest(filled: np.ndarray, size: int) -> np.ndarray:
    """Whether each bin is passed up: the emptiest of those that are not nearly full."""
    passed = np.zeros(len(filled), bool)
    passed[np.argsort(filled, kind="stable")[:PASSED_UP]] = True
    return passed & (filled < size * (1 - NEARLY_FULL))


def _deal_out(pieces: DataFrame) -> DataFrame:
    """Spread the pieces of every partition evenly over the leaves, one partition each; repeated rows spread like others."""
    pieces = stored(pieces, "pieces")
    return pieces.repartition(max(1, pieces.rdd.getNumPartitions(), -(-pieces.count() // LEAF_PIECES)))


def _pack_leaves(pieces: DataFrame, size: int) -> DataFrame:
    """Pack each partition by itself."""
    schema = pa.schema([("sequence_id", pa.int64()), ("offset", pa.int64()), ("filled", pa.int64()), ("up", pa.bool_()), ("node", pa.int64())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, held = TaskContext.get().partitionId(), list(batches)
        if not held:
            return
        table = pa.Table.from_batches(held)
        bins, offsets, filled = best_fit(table["length"].to_numpy(), size)
        columns = [(node << 32) + bins, offsets, filled[bins], _emptiest(filled, size)[bins], np.full(len(bins), node)]
        for field, values in zip(schema, columns, strict=True):
            table = table.append_column(field, pa.array(values, field.type))
        yield from table.to_batches()

    added = "sequence_id long, offset long, filled long, up boolean, node long"
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    return pieces.mapInArrow(pack, f"{kinds}, {added}")


def _pack_nodes(items: DataFrame, size: int, level: int) -> DataFrame:
    """Pack the items of each node; an item is an unfinished sequence of the level below."""

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        bins, offsets, filled = best_fit(group["filled"].to_numpy(), size)
        node = int(group["node"].iloc[0])
        return pd.DataFrame(
            {
                "item": group["item"],
                "sequence_id": (level << 56) + (node << 32) + bins,
                "offset": offsets,
                "filled": filled[bins],
                "up": _emptiest(filled, size)[bins],
                "node": node,
            }
        )

    ordered = items.withColumn("node", F.floor(F.col("node") / FAN_IN))
    return ordered.groupBy("node").applyInPandas(pack, "item long, sequence_id long, offset long, filled long, up boolean, node long")


def _passed_up(level: DataFrame) -> DataFrame:
    return level.where("up and offset = 0").select(F.col("sequence_id").alias("item"), "filled", "node")


def pack(pieces: DataFrame, size: int = SEQUENCE) -> DataFrame:
    """Give each piece a sequence and an offset so that sequences have no gaps and there are few of them.

    Needs a column ``length`` from 1 to ``size``; other columns are kept.  Any
    number of pieces, equal lengths and no pieces at all are fine.
    """
    leaves = stored(_pack_leaves(_deal_out(pieces), size), "packed-pieces")
    levels, nodes, below = [], leaves.rdd.getNumPartitions(), leaves
    # A node number grows no larger than the number of partitions, each of which packed its own leaves.
    nodes = max(nodes, 1 + (leaves.agg(F.max("node")).first()[0] or 0))
    while nodes > 1:
        levels.append(stored(_pack_nodes(_passed_up(below), size, len(levels) + 1), "packed-sequences"))
        below, nodes = levels[-1], -(-nodes // FAN_IN)
    final = None
    for level in reversed([leaves, *levels]):
        if final is not None:
            above = final.select(F.col("item").alias("sequence_id"), F.col("sequence_id").alias("_outer"), F.col("offset").alias("_shift"))
            level = (
                level.join(above, "sequence_id", "left")
                .withColumn("sequence_id", F.coalesce("_outer", "sequence_id"))
                .withColumn("offset", F.col("offset") + F.coalesce("_shift", F.lit(0)))
            )
        final = level
    return final.select(*pieces.columns, "sequence_id", "offset")


def assemble(packed: DataFrame) -> DataFrame:
    """The finished sequences: the ids of their pieces, joined in order, as little-endian 32-bit integers."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(parts.alias("_parts")).select(
        "sequence_id", F.aggregate("_parts", F.lit(b""), lambda ids, part: F.concat(ids, part["ids"])).alias("ids")
    )


def pack_documents(docs: DataFrame, pairs: BytePairs, size: int = SEQUENCE) -> DataFrame:
    """One row per piece of a document with its place in a training sequence.

    A null text counts as empty, repeated rows are packed like any others, an
    empty table gives no rows, and columns besides ``doc_id`` and ``text`` are not read.
    """
    return pack(token_pieces(docs, pairs, size), size)


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences, to spend as few padding tokens as possible."""
    return pack_documents(read_corpus_table(spark, folder, "documents"), vocabulary())
