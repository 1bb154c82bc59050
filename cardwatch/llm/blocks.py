"""Comparing the rows of large groups: pairs of blocks are dealt out over the cluster, so no task depends on a group's size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.texts import arrow_schema, stored, to_batches

# Documents of one group that are compared within one task.
BLOCK = 1000


def in_blocks(rows: DataFrame, sizes: DataFrame, key: str) -> DataFrame:
    """Deal the rows of each key into blocks and give each pair of blocks a task's worth of rows, ``unit``.

    ``sizes`` has ``key`` and ``size``.  ``side`` is 0 for the only or the first block of the pair and 1 for the second.
    """
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    dealt = rows.join(sizes, key).withColumn("_own", F.pmod(F.xxhash64("doc_id"), blocks).cast("int"))
    dealt = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    unit = F.xxhash64(key, F.least("_own", "_other"), F.greatest("_own", "_other"))
    return dealt.select(unit.alias("unit"), (F.col("_own") > F.col("_other")).cast("int").alias("side"), (F.col("_own") == F.col("_other")).alias("inner"), *rows.columns)


def between_groups(rows: DataFrame, key: str) -> DataFrame:
    """Deal the rows of each key out so that any two of different groups (``root``) meet in some ``unit``.

    Keys with a single group are left out.  Members of a key's largest group
    need not meet each other, so a large group with a few strangers is dealt
    out about once, however many blocks it fills.
    """
    groups = rows.groupBy(key, "root").agg(F.count("*").alias("size"))
    keys = groups.groupBy(key).agg(F.max(F.struct("size", "root")).alias("main"), F.sum("size").alias("size"), F.count("*").alias("groups")).where("groups > 1")
    blocks = lambda size: F.ceil(size / BLOCK).cast("int")
    mixed = keys.select(key, F.col("main.root").alias("_main"), blocks(F.col("main.size")).alias("_mains"), blocks(F.col("size") - F.col("main.size")).alias("_strangers"))
    dealt = rows.join(stored(mixed, "mixed-keys"), key)

    inside, total = F.col("root") == F.col("_main"), F.col("_mains") + F.col("_strangers")
    place = lambda count: F.pmod(F.xxhash64("doc_id"), F.col(count)).cast("int")
    dealt = dealt.withColumn("_own", F.when(inside, place("_mains")).otherwise(F.col("_mains") + place("_strangers")))
    partners = F.sequence(F.when(inside, F.col("_mains")).otherwise(0), total - 1)
    # Strangers of one block meet wherever their block meets another.
    dealt = dealt.withColumn("_other", F.explode(F.array_remove(partners, F.col("_own"))))
    return dealt.select(F.xxhash64(key, F.least("_own", "_other"), F.greatest("_own", "_other")).alias("unit"), *rows.columns)


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Whole units from batches that are sorted by ``unit``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        unit = batch.column("unit").to_numpy()
        if not len(unit):
            continue
        cuts = [0, *(np.flatnonzero(np.diff(unit)) + 1).tolist(), len(unit)]
        for a, b in zip(cuts, cuts[1:], strict=False):
            if held and held[-1].column("unit")[0].as_py() != unit[a]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def map_units(rows: DataFrame, compare, schema: str) -> DataFrame:
    """Run ``compare`` on each unit; it returns columns."""
    out = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, held = [[] for _ in out], 0
        for table in _units(batches):
            for column, values in zip(gathered, compare(table), strict=True):
                column.append(values)
            held += table.num_rows
            if held > 20_000:
                yield from to_batches(map(np.concatenate, gathered), out)
                gathered, held = [[] for _ in out], 0
        if held:
            yield from to_batches(map(np.concatenate, gathered), out)

    return rows.repartition("unit").sortWithinPartitions("unit").mapInArrow(run, schema)


def link(group: np.ndarray, partners: Iterator[tuple[int, np.ndarray]]) -> np.ndarray:
    """Join the numbered groups of linked items; ``partners`` yields an item with the items it is linked to."""
    for item, linked in partners:
        joined = group[linked]
        joined = joined[joined != group[item]]
        if len(joined):
            group[np.isin(group, joined)] = group[item]
    return group


def smallest(ids: np.ndarray, group: np.ndarray) -> np.ndarray:
    """For each item the smallest id of its group."""
    least = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(least, group, ids)
    return least[group]


def tie_signatures(similar: float) -> Callable[[pa.Table], tuple[np.ndarray, ...]]:
    """Ties groups (``root``) with documents whose signatures of 16-bit minimum hashes agree about as much as ``similar`` asks, chance allowed for."""

    def tie(table: pa.Table) -> tuple[np.ndarray, ...]:
        known = table["root"].to_numpy()
        marks = np.frombuffer(b"".join(table["signature"].to_pylist()), ">u2").reshape(len(known), -1).astype(np.uint16)
        least = marks.shape[1] * (similar - 4 * (similar * (1 - similar) / marks.shape[1]) ** 0.5)
        _, group, sizes = np.unique(known, return_inverse=True, return_counts=True)
        # The largest group comes last, since its members are not compared with each other.
        order = np.argsort(group == sizes.argmax(), kind="stable")
        known, marks, group = known[order], marks[order], group[order]
        group = link(group, ((i, i + 1 + np.flatnonzero((marks[i + 1 :] == marks[i]).sum(1) >= least)) for i in range(len(known) - sizes.max())))
        ties = np.unique(np.stack([known, smallest(known, group)]), axis=1)
        return tuple(ties[:, ties[0] != ties[1]])

    return tie


def link_texts(similar: float, shingles: Callable[[list[str]], list[np.ndarray]]) -> Callable[[pa.Table], tuple[np.ndarray, ...]]:
    """Links documents with similar shingle sets: for each the smallest document it is linked with and the number of links.

    ``copies`` says how many documents a row stands for.
    """

    def verify(table: pa.Table) -> tuple[np.ndarray, ...]:
        # A repeated row brings its text twice.
        table = table.take(np.unique(table["doc_id"].to_numpy(), return_index=True)[1])
        ids, copies, side = (table[c].to_numpy() for c in ("doc_id", "copies", "side"))
        inner = table["inner"][0].as_py()
        sets = shingles(table["text"].to_pylist())
        sizes = np.array([len(s) for s in sets])
        shared = common_shingles(sets)
        linked = shared >= similar * (sizes[:, None] + sizes - shared) - 1e-9
        np.fill_diagonal(linked, False)
        if not inner:
            linked &= side[:, None] != side
        group = link(np.arange(len(ids)), ((i, np.flatnonzero(row)) for i, row in enumerate(linked)))
        return ids, smallest(ids, group), linked @ copies

    return verify


def common_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections, by multiplying the incidence matrix of the shared shingles in strips."""
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    often = count > 1
    kept = often[column]
    row, column = row[kept], (np.cumsum(often) - 1)[column[kept]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    total = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(often.sum()), 4096):
        a, b = np.searchsorted(column, [start, start + 4096])
        strip = np.zeros((len(sets), min(4096, int(often.sum()) - start)), np.float32)
        strip[row[a:b], column[a:b] - start] = 1
        total += strip @ strip.T
    return total
