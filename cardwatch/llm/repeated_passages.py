"""Removes passages of at least 400 bytes that occur more than once in a corpus, wherever they occur.

Every 400-byte window is assigned to the smallest hash among the 128-byte
strings inside it, its anchor.  Equal windows have equal anchors, so only
stretches of text with the same anchor can repeat one another; neighbouring
windows of one anchor form a run.  Runs with equal bytes are repeated as a
whole and need no closer look.  Different runs of one anchor are compared with
a suffix array, in which equal windows stand side by side.  An anchor with very
many different runs is not gathered in one task: its windows are compared by
digest, spread over the cluster.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.suffix_arrays import suffix_arrays
from cardwatch.llm.texts import arrow_schema, map_texts, read_corpus_table, stored, to_batches

WINDOW, ANCHOR = 400, 128
# A long text is cut into slices of this many windows; the slices overlap, so no window is lost.
SLICE = 1 << 20
# Different runs of one anchor that one task compares; beyond that, windows are compared by digest.
MOST_RUNS = 64
# Bytes whose suffixes are sorted at once.
SORTED_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15 | 5)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))


def _powers(base: np.uint64) -> np.ndarray:
    powers = np.full(SLICE + WINDOW, base)
    powers[0] = 1
    return np.multiply.accumulate(powers)


class RunFinder:
    """Cuts texts into runs: neighbouring windows with the same anchor."""

    def __init__(self):
        self.up, self.down = _powers(_BASE), _powers(_INVERSE)
        self.bytes = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)

    def runs(self, raw: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First window, number of windows and anchor hash of each run of a slice with at least one window."""
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.bytes[raw] * self.up[: len(raw)])])
        hashes = (total[ANCHOR:] - total[:-ANCHOR]) * self.down[: len(raw) - ANCHOR + 1]
        hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        # The place fills the last bits, so the smallest value also tells where it stands; the first of equal ones wins.
        marked = hashes & ~np.uint64(2**21 - 1) | np.arange(len(hashes), dtype=np.uint64)
        width = WINDOW - ANCHOR + 1
        padded = np.full(-(-len(marked) // width) * width, ~np.uint64(0))
        padded[: len(marked)] = marked
        blocks = padded.reshape(-1, width)
        ahead = np.minimum.accumulate(blocks, 1).ravel()
        behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
        windows = len(raw) - WINDOW + 1
        at = np.minimum(behind[:windows], ahead[width - 1 : width - 1 + windows]) & np.uint64(2**21 - 1)
        first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
        return first, np.diff(np.r_[first, windows]), hashes[at[first].astype(np.int64)].view(np.int64)


def _once(keys: list[bytes]) -> tuple[list[bool], list[bool]]:
    """For each key whether it is the first of its kind here, and whether it has others."""
    count: dict[bytes, int] = {}
    first = []
    for key in keys:
        first.append(key not in count)
        count[key] = count.get(key, 0) + 1
    return first, [count[k] > 1 for k in keys]


RUNS = "row long, start long, windows long, anchor long, digest binary, repeated boolean"


def _find_runs(docs: DataFrame) -> DataFrame:
    """Runs of all texts.  Of equal runs in a batch only the first keeps its digest; the others are known to be repeated."""

    def make():
        finder = RunFinder()

        def find(rows, texts):
            row, start, windows, anchor, digest = [], [], [], [], []
            for own, text in zip(rows, texts, strict=True):
                raw = text.encode()
                for cut in range(0, max(len(raw) - WINDOW + 1, 0), SLICE):
                    part = raw[cut : cut + SLICE + WINDOW - 1]
                    first, count, hashes = finder.runs(np.frombuffer(part, np.uint8))
                    row += [own] * len(first)
                    start += (first + cut).tolist()
                    windows += count.tolist()
                    anchor += hashes.tolist()
                    digest += [hashlib.blake2b(part[a:b], digest_size=16).digest() for a, b in zip(first.tolist(), (first + count + WINDOW - 1).tolist(), strict=True)]
            first, repeated = _once(digest)
            return row, start, windows, anchor, [d if f else None for d, f in zip(digest, first, strict=True)], repeated

        return find

    return map_texts(docs, ["row", "text"], make, RUNS)


def _repeated(joined: list[bytes], sizes: list[list[int]]) -> list[list[np.ndarray]]:
    """Per group and region, the numbers of the windows that occur again in the group.

    Each group is one text of the suffix sorting.  Equal windows are neighbours
    among the sorted suffixes that still have 400 bytes of their region before them.
    """
    raw = np.frombuffer(b"".join(joined), np.uint8)
    edges = np.cumsum([0, *(s + 1 for group in sizes for s in group)])
    order = suffix_arrays(raw.astype(np.int64), np.array([len(j) for j in joined]))
    region = np.searchsorted(edges, order, side="right") - 1
    fits = order + WINDOW < edges[region + 1]
    order = order[fits]
    pairs = np.flatnonzero(_same_window(raw, order[:-1], order[1:]))
    hit = np.zeros(len(raw), bool)
    hit[order[pairs]] = hit[order[pairs + 1]] = True
    out, at = [], 0
    for group in sizes:
        out.append([np.flatnonzero(hit[edges[at + k] : edges[at + k + 1]]) for k in range(len(group))])
        at += len(group)
    return out


def _same_window(raw: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the windows at two places agree in every byte; a few bytes rule out most pairs first."""
    same = np.arange(len(a))
    for probe in (WINDOW - 1, 0, WINDOW // 2, WINDOW // 4, 3 * WINDOW // 4):
        same = same[raw[a[same] + probe] == raw[b[same] + probe]]
    windows = np.lib.stride_tricks.sliding_window_view(raw, WINDOW)
    result = np.zeros(len(a), bool)
    for start in range(0, len(same), 20_000):
        part = same[start : start + 20_000]
        result[part] = (windows[a[part]] == windows[b[part]]).all(1)
    return result


def _stretches(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each stretch of consecutive numbers."""
    edge = np.flatnonzero(np.r_[True, np.diff(numbers) != 1]) if len(numbers) else numbers
    return numbers[edge], np.diff(np.r_[edge, len(numbers)])


SPANS = "row long, start long, windows long"


def _compare_runs(regions: DataFrame) -> DataFrame:
    """Repeated windows of runs whose bytes differ from those of all others; anchors stay together in a task."""
    schema = arrow_schema(SPANS)

    def found(groups: list[list[tuple]]) -> Iterator[pa.RecordBatch]:
        joined = [b"\1".join(_above_marks(r[4]) for r in g) + b"\0" for g in groups]
        out = []
        for group, hits in zip(groups, _repeated(joined, [[len(r[4]) for r in g] for g in groups]), strict=True):
            for (_, row, start, repeated, _), numbers in zip(group, hits, strict=True):
                if not repeated:
                    out += [(row, start + a, n) for a, n in zip(*(x.tolist() for x in _stretches(numbers)), strict=True)]
        if out:
            yield from to_batches(zip(*out, strict=True), schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups, size, anchor = [], 0, None
        for batch in batches:
            for record in zip(*(batch.column(c).to_pylist() for c in ("anchor", "row", "start", "repeated", "region")), strict=True):
                if record[0] != anchor:
                    if size > SORTED_BYTES:
                        yield from found(groups)
                        groups, size = [], 0
                    groups.append([])
                    anchor = record[0]
                groups[-1].append(record)
                size += len(record[4])
        if groups:
            yield from found(groups)

    return regions.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(run, SPANS)


# Bytes 0 and 1 end regions and groups in the sorted text; UTF-8 never uses 0xFE and 0xFF, which stand in for them.
_MARKS = bytes([0xFE, 0xFF, *range(2, 256)])


def _above_marks(region: bytes) -> bytes:
    return region.translate(_MARKS)


def _compare_windows(regions: DataFrame) -> DataFrame:
    """The same for anchors with very many different runs: equal windows meet by digest, one row for each kind and batch."""
    digests = arrow_schema("row long, start long, windows long, digest binary, repeated boolean")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                rows, starts, regions = (part.column(c).to_pylist() for c in ("row", "start", "region"))
                places = [(row, start + k) for row, start, r in zip(rows, starts, regions, strict=True) for k in range(len(r) - WINDOW + 1)]
                keys = [hashlib.blake2b(r[k : k + WINDOW], digest_size=16).digest() for r in regions for k in range(len(r) - WINDOW + 1)]
                first, repeated = _once(keys)
                row, start = zip(*places, strict=True)
                yield from to_batches((row, start, [1] * len(row), [k if f else None for k, f in zip(keys, first, strict=True)], repeated), digests)

    windows = stored(regions.mapInArrow(run, "row long, start long, windows long, digest binary, repeated boolean"), "windows")
    return _known(windows, _kinds(windows, []))


def _kinds(runs: DataFrame, keys: list[str]) -> DataFrame:
    """Each different run once, whether it is repeated, and where one of its kind stands."""
    sample = F.min(F.struct("row", "start", "windows")).alias("sample")
    kinds = runs.where("digest is not null").groupBy(*keys, "digest").agg(((F.count("*") > 1) | F.bool_or("repeated")).alias("repeated"), sample)
    return stored(kinds, "run-kinds")


def _known(runs: DataFrame, kinds: DataFrame) -> DataFrame:
    """Windows that lie in a run with equal copies."""
    here = runs.where("repeated").select("row", "start", "windows")
    elsewhere = runs.where("not repeated").join(kinds.where("repeated").select("digest"), "digest").select("row", "start", "windows")
    return here.unionByName(elsewhere)


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``row``, ``start`` and ``windows``: stretches of windows that also start elsewhere.  ``docs`` has ``row`` and ``text``."""
    runs = stored(_find_runs(docs), "runs")
    kinds = _kinds(runs, ["anchor"])
    shared = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    wanted = kinds.join(shared, "anchor").select("anchor", "kinds", "repeated", "sample.*")
    # Equal rows have equal texts, so any of them can lend its bytes.
    texts = docs.select("row", F.encode(F.coalesce("text", F.lit("")), "utf-8").alias("bytes"))
    region = F.substring("bytes", F.col("start").cast("int") + 1, (F.col("windows") + WINDOW - 1).cast("int"))
    regions = stored(wanted.join(texts, "row").select("anchor", "kinds", "repeated", "row", "start", region.alias("region")), "run-texts")
    few, many = regions.where(F.col("kinds") <= MOST_RUNS), regions.where(F.col("kinds") > MOST_RUNS)
    return _known(runs, kinds).unionByName(_compare_runs(few)).unionByName(_compare_windows(many))


RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text string"


def remove_repeated_passages(docs: DataFrame, keep_text: bool = True) -> DataFrame:
    """Cut every byte that lies in a 400-byte string which also starts anywhere else in the corpus.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed
    stretches), ``kept_sha256`` of the remaining bytes and, if asked for,
    ``kept_text``, where a cut through a character drops its rest.  All copies
    of a passage go, also the first.  Null and empty texts keep nothing and lose
    nothing; repeated rows are copies of one another; other columns are not read.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    # A repeated row is a text of its own when windows are counted, so rows are not made distinct.
    spans = repeated_spans(docs).groupBy("row").agg(F.collect_set(F.struct("start", "windows")).alias("spans"))
    flat = F.flatten(F.transform(F.array_sort("spans"), lambda s: F.array(s["start"], s["start"] + s["windows"] + WINDOW - 1)))
    marked = docs.join(spans.select("row", flat.alias("spans")), "row", "left").withColumn("spans", F.coalesce("spans", F.array().cast("array<long>")))

    def make():
        def cut(ids, spans, texts):
            out = []
            for doc, edges, text in zip(ids, spans, texts, strict=True):
                raw, kept, at, pieces = text.encode(), [], 0, 0
                for start, stop in zip(edges[::2], edges[1::2], strict=True):
                    if start > at or not pieces:
                        kept.append(raw[at:start])
                        pieces += 1
                    at = max(at, stop)
                kept.append(raw[at:])
                rest = b"".join(kept)
                out.append((doc, len(raw), len(raw) - len(rest), pieces, hashlib.sha256(rest).hexdigest(), rest.decode(errors="ignore") if keep_text else None))
            return zip(*out, strict=True)

        return cut

    result = map_texts(marked, ["doc_id", "spans", "text"], make, RESULT)
    return result if keep_text else result.drop("kept_text")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages that it shares with others or repeats itself."""
    return remove_repeated_passages(read_corpus_table(spark, folder, "documents"), keep_text=False)
