"""Shared plumbing: reading tables, walking Arrow batches in bounded pieces, intermediate results."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from cardwatch.plans.settings import checkpoint_dir

# Texts handled at once inside a task, in bytes, so that memory does not depend on the batch size of the session.
SLICE_BYTES = 4 << 20
# Rows up to which an intermediate result may be sent to every executor in a join.
BROADCAST_ROWS = 100_000


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def slices(batches: Iterable[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut record batches into pieces of about ``SLICE_BYTES`` of text; a longer single text is a piece of its own."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_pylist()
        start = total = 0
        for i, size in enumerate(sizes):
            if i > start and total + size > SLICE_BYTES:
                yield batch.slice(start, i - start)
                start, total = i, 0
            total += size
        if len(sizes) > start:
            yield batch.slice(start)


def map_texts(docs: DataFrame, columns: list[str], make: Callable[[], Callable], schema: str) -> DataFrame:
    """Apply a batch function to whole texts.

    ``make`` runs once per task and returns a function that takes one value
    list per name in ``columns`` (the last one holds texts; null reads as the
    empty text) and returns the output columns as lists or arrays.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        handle = None
        for part in slices(batches, columns[-1]):
            handle = handle or make()
            values = [part.column(c).to_pylist() for c in columns]
            values[-1] = [t or "" for t in values[-1]]
            yield from to_batches(handle(*values), arrow_schema)

    selected = docs.select(*columns)
    arrow_schema = _arrow_schema(schema)
    return selected.mapInArrow(run, schema)


def filter_texts(docs: DataFrame, make: Callable[[], Callable]) -> DataFrame:
    """Keep the rows, with all their columns, for whose ``text`` the function that ``make`` returns says so.

    The function takes a list of texts (null reads as empty) and returns an array of booleans.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keeps = None
        for part in slices(batches):
            keeps = keeps or make()
            yield part.filter(pa.array(keeps([t or "" for t in part.column("text").to_pylist()]), pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def to_batches(columns: Iterable, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    arrays = [pa.array(c, type=f.type) for c, f in zip(columns, schema, strict=True)]
    for start in range(0, len(arrays[0]), 50_000):
        yield pa.RecordBatch.from_arrays([a.slice(start, 50_000) for a in arrays], schema=schema)


ARROW_TYPES = {
    "long": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "array<long>": pa.list_(pa.int64()),
    "array<string>": pa.list_(pa.string()),
}


def _arrow_schema(schema: str) -> pa.Schema:
    fields = [f.strip().split(" ", 1) for f in schema.split(",")]
    return pa.schema([(name, ARROW_TYPES[kind.strip()]) for name, kind in fields])


arrow_schema = _arrow_schema


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write an intermediate result below the session's checkpoint folder and read it back.

    Later steps then re-read files instead of repeating the work behind them,
    also when an executor is lost.  The folder belongs to one run; the owner of
    the checkpoint folder clears it with the other checkpoints.

    Files of numbers are many times smaller than the same rows in memory.  So
    that Spark does not gather a large result on the driver because its files
    are small, results of more than ``BROADCAST_ROWS`` rows join by sorting.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/corpus-{purpose}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    result = spark.read.schema(df.schema).parquet(path)
    # Counted from the files: after an Observation, Spark cannot apply a forest trained in the same session.
    return result.hint("merge") if result.count() > BROADCAST_ROWS else result


# Odd multipliers of the hash below.
_SYMBOL, _PLACE = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def run_hashes(symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """64-bit hashes of the runs that follow one another in ``symbols`` (characters or bytes)."""
    # Symbol and place have 32 bits each, so no two pairs of them are mixed from the same number.
    mixed = symbols.astype(np.uint64) << np.uint64(32)
    mixed |= np.arange(len(symbols), dtype=np.uint32) - np.repeat(starts.astype(np.uint32), lengths)
    mixed *= _SYMBOL
    mixed ^= mixed >> np.uint64(29)
    mixed *= _PLACE
    mixed ^= mixed >> np.uint64(32)
    return np.add.reduceat(mixed, starts) * _SYMBOL ^ lengths.astype(np.uint64)


# Words are runs of digits, letters and non-ASCII characters; A-Z reads as a-z and all other bytes as blanks.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def words_of(text: str) -> list[bytes]:
    return text.encode().translate(FOLD).split()


# Words are what white space parts; A-Z reads as a-z.
BLANKS = bytes(b + 32 if 65 <= b <= 90 else 32 if 9 <= b <= 13 else b for b in range(256))


def shingle_sets(texts: list[str], size: int, fold: bytes = FOLD) -> list[np.ndarray]:
    """Sorted hashes of the distinct runs of ``size`` words of each text; of all its words, if there are fewer.

    ``fold`` maps the bytes of a text so that blanks part its words.
    """
    raw = np.frombuffer(b"\n".join(t.encode().translate(fold) for t in texts) + b"\n", np.uint8)
    inside = (raw != 32) & (raw != 10)
    begins = inside & ~np.r_[False, inside[:-1]]
    text_of = np.cumsum(raw == 10)[begins]
    symbols = raw[inside].astype(np.uint32)
    starts = np.flatnonzero(begins[inside])
    if not len(starts):
        return [np.empty(0, np.uint64)] * len(texts)
    words = run_hashes(symbols, starts, np.diff(np.r_[starts, len(symbols)]))
    edges = np.searchsorted(text_of, np.arange(len(texts) + 1))
    sets = []
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
        width = min(size, b - a)
        total = np.zeros(b - a - width + 1 if width else 0, np.uint64)
        for k in range(width):
            total = (total ^ (total >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + words[a + k : b - width + k + 1]
        sets.append(np.unique(total))
    return sets
