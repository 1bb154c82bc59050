"""Finds stretches of words that repeat with a fixed period, such as looping output or pasted blocks, and collapses them.

Every word of a run of ``TURNS`` periods occurs at least so often in it.  A word
that is rarer within its segment therefore belongs to no run and splits the
segment; the parts are counted again until nothing splits any more.  Only what
survives is scanned for equal words at a distance.  All texts of a batch are
worked on together.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.texts import map_texts

# A run has at least TURNS times its period and at least LEAST words.
TURNS, LEAST = 4, 6


def surviving_words(words: np.ndarray, text_of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words that can belong to a run, and the segment of each.

    ``words`` numbers the words of all texts, ``text_of`` names the text of each.
    """
    place, segment = np.arange(len(words)), text_of
    while len(place):
        _, group, count = np.unique(segment.astype(np.int64) * (int(words.max()) + 1) + words[place], return_inverse=True, return_counts=True)
        frequent = count[group] >= TURNS
        place, segment = place[frequent], segment[frequent]
        parts = np.cumsum((np.diff(place, prepend=-2) != 1) | (np.diff(segment, prepend=-1) != 0))
        long_enough = np.bincount(parts)[parts] >= LEAST
        place, segment = place[long_enough], parts[long_enough]
        if frequent.all() and long_enough.all():
            break
    return place, segment


def _stretch(words: np.ndarray, at: int, lag: int) -> tuple[int, int]:
    """The longest stretch around ``at`` in which words ``lag`` apart are equal."""
    low, high, step = at, at, 64
    while True:
        part = words[high : high + step][: len(words) - lag - high]
        differs = part != words[high + lag : high + lag + len(part)]
        if differs.any() or not len(part):
            high += int(differs.argmax()) if len(part) else 0
            break
        high, step = high + len(part), step * 2
    step = 64
    while low:
        first = max(0, low - step)
        differs = (words[first:low] != words[first + lag : low + lag])[::-1]
        if differs.any():
            low -= int(differs.argmax())
            break
        low, step = first, step * 2
    return low, high + lag


def scan_lags(words: np.ndarray, longest: int) -> list[tuple[int, int, int]]:
    """All runs (start, end, period) of a sequence whose segments, of at most ``longest`` words, are parted by words of their own.

    Periods from ``half`` to twice that are looked for together.  Windows of
    ``2 * half`` words are numbered so that equal ones share a number, and each
    window that starts at a multiple of ``half`` is compared with those that
    start ``half`` to ``2 * half`` later; every run holds such a pair.  Two
    matches of one window mean a shorter period, which is found by itself.
    """
    runs: dict[tuple[int, int], int] = {}
    half, names = 1, words
    while half * TURNS <= longest and len(names) > half:
        names = np.unique(names[:-half].astype(np.int64) * (int(names.max()) + 1) + names[half:], return_inverse=True)[1]
        rows = -(-len(names) // half)
        table = np.full(rows * half, -1, np.int64)
        table[: len(names)] = names
        table = table.reshape(rows, half)
        same = table[1:] == table[:-1, :1]
        once = np.flatnonzero(same.sum(1) == 1)
        lags, starts = half + same[once].argmax(1), once * half
        order = np.lexsort((starts, lags))
        lag, covered = 0, 0
        for k in order.tolist():
            if lags[k] == lag and starts[k] < covered:
                continue
            lag = int(lags[k])
            start, end = _stretch(words, int(starts[k]), lag)
            covered = end - lag
            if end - start >= max(LEAST, TURNS * lag):
                runs.setdefault((start, end), lag)
        half *= 2
    return [(start, end, period) for (start, end), period in runs.items()]


def find_runs(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """The runs (start, length, period) of each text, given as its words, ordered by start and period."""
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    sizes = [len(words) for words in texts]
    if not sum(sizes):
        return found
    words = pa.array([w for words in texts for w in words], pa.large_binary()).dictionary_encode().indices.to_numpy()
    text_of = np.repeat(np.arange(len(texts)), sizes)
    place, segment = surviving_words(words, text_of)
    if not len(place):
        return found
    # Between two segments stands a number that occurs nowhere else.
    breaks = np.flatnonzero(np.diff(segment)) + 1
    sequence = np.insert(words[place].astype(np.int64), breaks, int(words.max()) + 1 + np.arange(len(breaks)))
    origin = np.insert(place, breaks, -1)
    first = [0, *accumulate(sizes)]
    for start, end, period in scan_lags(sequence, int(np.bincount(segment).max())):
        text = int(text_of[origin[start]])
        found[text].append((int(origin[start]) - first[text], end - start, period))
    return [sorted(runs, key=lambda r: (r[0], r[2])) for runs in found]


def _collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    """The words without those that a run repeats."""
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(kept).tolist()]
    return b" ".join(words).decode()


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` (start, length and period in words) and ``text``, in which only the first period of each run is left.

    Words are what white space parts, and in ``text`` one space stands between
    them.  A run is as long as possible, named by its smallest period, and has
    at least four periods and six words.  Null and empty texts have no runs and
    an empty ``text``.  Repeated rows are read row by row; other columns are not read.
    """

    def make():
        def handle(ids, texts):
            words = [t.encode().split() for t in texts]
            runs = find_runs(words)
            parts = [[[r[k] for r in own] for own in runs] for k in range(3)]
            return ids, *parts, [_collapsed(w, r) for w, r in zip(words, runs, strict=True)]

        return handle

    found = map_texts(docs, ["doc_id", "text"], make, "doc_id long, start array<long>, length array<long>, period array<long>, text string")
    return found.select("doc_id", F.arrays_zip("start", "length", "period").alias("runs"), "text")


def describe_runs(collapsed: DataFrame) -> DataFrame:
    """One line per document: the number of runs, the longest one (nulls without runs), and digests of all runs and of the text left."""
    # The largest of these is the longest run; of equally long ones, that with the smallest start, then period.
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("finer"))))
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    described = collapsed.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        longest.alias("longest"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
    return described.select(
        "doc_id",
        "n_runs",
        (-F.col("longest.before")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.finer")).alias("period"),
        F.expr("longest.length * 1000 div -longest.finer").alias("exponent_milli"),
        "runs_sha256",
        "collapsed_sha256",
    )
