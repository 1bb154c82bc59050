"""Finds passages of benchmark items in training documents with an FM-index per shard.

A shard is a batch of documents inside a task.  Its words become numbers, the
stretches that could hold a test phrase go into an FM-index (a suffix-sorted
Burrows-Wheeler transform with wavelet-matrix ranks), all phrases are searched
backwards at once, and sampled suffix positions tell where they occur.
"""

from __future__ import annotations

from functools import partial
from itertools import chain, repeat

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.texts import filter_texts, map_texts, read_corpus_table, words_of

WINDOW = 10
# Bytes of benchmark text that travel with a task; a larger benchmark is searched block by block.
BLOCK_BYTES = 32 << 20
SAMPLED = 8

# Symbols of the index: its end, the gap between stretches, then the words of the phrases.
END, GAP, FIRST_WORD = 0, 1, 2


class WaveletMatrix:
    """Ranks of symbols in a sequence: how often a symbol occurs before a place."""

    def __init__(self, symbols: np.ndarray, size: int):
        self.levels = []
        for bit in reversed(range(max(1, int(size - 1).bit_length()))):
            ones = (symbols >> bit & 1).astype(bool)
            self.levels.append((bit, np.concatenate([[0], np.cumsum(~ones)])))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        start = np.zeros_like(place)
        for bit, zeros in self.levels:
            one = (symbol >> bit & 1).astype(bool)
            start = np.where(one, zeros[-1] + start - zeros[start], zeros[start])
            place = np.where(one, zeros[-1] + place - zeros[place], zeros[place])
        return place - start


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in ascending order, by doubling the compared length; the last symbol must be the only smallest."""
    order = np.argsort(symbols, kind="stable")
    rank = np.empty(len(symbols), np.int64)
    rank[order] = np.cumsum(np.r_[0, np.diff(symbols[order]) != 0])
    reach = 1
    while rank[order[-1]] < len(symbols) - 1:
        after = np.zeros(len(symbols), np.int64)
        after[:-reach] = rank[reach:] + 1
        key = rank * (len(symbols) + 1) + after
        order = np.argsort(key, kind="stable")
        rank[order] = np.cumsum(np.r_[0, np.diff(key[order]) != 0])
        reach *= 2
    return order


class FmIndex:
    def __init__(self, symbols: np.ndarray, size: int):
        """``symbols`` must end with ``END``, which occurs nowhere else; all are below ``size``."""
        order = suffix_order(symbols)
        self.last = symbols[order - 1]
        self.ranks = WaveletMatrix(self.last, size)
        self.smaller = np.cumsum(np.r_[0, np.bincount(symbols, minlength=size)])
        self.sampled = np.where(order % SAMPLED == 0, order, -1)

    def _before(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        return self.smaller[symbol] + self.ranks.rank(symbol, place)

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All occurrences of the phrases (rows, padded on the right) as phrase numbers and places."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.last))
        alive = np.arange(len(phrases))
        for back in range(1, int(lengths.max(initial=0)) + 1):
            going = alive[lengths[alive] >= back]
            symbol = phrases[going, lengths[going] - back]
            low[going], high[going] = self._before(symbol, low[going]), self._before(symbol, high[going])
            alive = alive[low[alive] < high[alive]]
        count = (high - low)[alive]
        phrase = np.repeat(alive, count)
        row = np.repeat(low[alive] - np.cumsum(count) + count, count) + np.arange(count.sum())
        # Walk back through the text until a sampled suffix tells the place.
        place, steps = self.sampled[row].copy(), 0
        open_ = np.flatnonzero(place < 0)
        while len(open_):
            steps += 1
            row[open_] = self._before(self.last[row[open_]], row[open_])
            found = self.sampled[row[open_]]
            place[open_] = np.where(found >= 0, found + steps, -1)
            open_ = open_[found < 0]
        return phrase, place


class Phrases:
    """The distinct windows of consecutive words of benchmark items, and the items each belongs to."""

    def __init__(self, items: list[tuple[str | None, str]], window: int = WINDOW):
        self.words: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            ids = [self.words.setdefault(w, FIRST_WORD + len(self.words)) for w in words_of(text)]
            for start in range(max(1, len(ids) - window + 1)) if ids else ():
                owners.setdefault(tuple(ids[start : start + window]), set()).update([] if item is None else [item])
        self.size = FIRST_WORD + len(self.words)
        self.owners = [sorted(o) for o in owners.values()]
        self.lengths = np.array([len(p) for p in owners], np.int64)
        self.table = np.zeros((len(owners), window), np.int64)
        for row, phrase in enumerate(owners):
            self.table[row, : len(phrase)] = phrase
        pairs = self.table[:, :-1] * self.size + self.table[:, 1:]
        self.pairs = np.unique(pairs[self.table[:, 1:] > 0])

    def candidates(self, ids: np.ndarray) -> np.ndarray:
        """Places of words in stretches whose neighbours all follow each other in some phrase and that are long enough for one."""
        if len(ids) == 0 or len(self.lengths) == 0:
            return np.empty(0, np.int64)
        pair = ids[:-1] * self.size + ids[1:]
        at = np.minimum(np.searchsorted(self.pairs, pair), max(len(self.pairs) - 1, 0))
        linked = (self.pairs[at] == pair) if len(self.pairs) else np.zeros(len(pair), bool)
        stretch = np.cumsum(np.r_[True, ~linked]) - 1
        long_enough = np.bincount(stretch) >= self.lengths.min()
        return np.flatnonzero(long_enough[stretch] & (ids >= FIRST_WORD))

    def find(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Phrases and the places of their first words in a sequence of word numbers (0: no word of a phrase)."""
        kept = self.candidates(ids)
        if not len(kept):
            return kept, kept
        # A gap goes wherever neighbours in the index are none in the documents.
        breaks = np.r_[False, np.diff(kept) != 1]
        slots = np.arange(len(kept)) + np.cumsum(breaks)
        symbols = np.full(slots[-1] + 2, GAP)
        symbols[slots], symbols[-1] = ids[kept], END
        phrase, place = FmIndex(symbols, self.size).search(self.table, self.lengths)
        return phrase, kept[np.searchsorted(slots, place)]


    def find_in(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Number of words of each text, and for each occurrence its text, its phrase and its first word."""
        words = [words_of(t) for t in texts]
        counts = np.array([len(w) for w in words])
        # One place more per text keeps phrases from crossing into the next one.
        with_gaps = chain.from_iterable(chain(w, (None,)) for w in words)
        ids = np.fromiter(map(self.words.get, with_gaps, repeat(0)), np.int64, counts.sum() + len(words))
        first = np.cumsum(counts + 1) - counts - 1
        phrase, place = self.find(ids)
        text = np.searchsorted(first, place, side="right") - 1
        return counts, text, phrase, place - first[text]


def _search(docs: DataFrame, phrases: Phrases, last: bool) -> DataFrame:
    """Add the phrases of one block to the ``spans`` and ``items`` found so far; the last search drops the text."""

    def make():
        def search(doc_ids, known_spans, known_items, texts):
            counts, doc, phrase, word = phrases.find_in(texts)
            spans = [list(zip(s[::2], s[1::2], strict=True)) for s in known_spans]
            items = [set(i) for i in known_items]
            for d, p, start in zip(doc.tolist(), phrase.tolist(), word.tolist(), strict=True):
                items[d].update(phrases.owners[p])
                spans[d].append((start, start + int(phrases.lengths[p])))
            found = doc_ids, counts, [merge_spans(s) for s in spans], [sorted(i) for i in items]
            return found if last else (*found, texts)

        return search

    schema = "doc_id long, n_words long, spans array<long>, items array<string>" + ", text string" * (not last)
    return map_texts(docs, ["doc_id", "spans", "items", "text"], make, schema)


def merge_spans(spans: list[tuple[int, int]]) -> list[int]:
    """Join spans that overlap or touch; returns start, end, start, end, ..."""
    merged: list[int] = []
    for start, stop in sorted(spans):
        if merged and start <= merged[-1]:
            merged[-1] = max(merged[-1], stop)
        else:
            merged += [start, stop]
    return merged


def benchmark_blocks(benchmark: DataFrame, window: int = WINDOW):
    """The benchmark's phrases in blocks of bounded size; items without text are left out, those without id have no owner to name."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text").dropna(subset="text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        yield Phrases([(r.item, r.text) for r in rows], window)


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Mark the words of each document that lie in a test phrase: ``window`` consecutive words of an item, or a shorter item.

    Returns ``doc_id``, ``n_words``, ``spans`` (numbers of the first word and
    of the one after the last, flattened) and ``items``.  An item without
    ``item_id`` is searched too, but not listed.  Null and empty texts have no
    words, an empty benchmark hits nothing, repeated rows are searched row by
    row, and other columns are not read.
    """
    found = docs.select("doc_id", "text", F.array().cast("array<long>").alias("spans"), F.array().cast("array<string>").alias("items"))
    blocks = benchmark_blocks(benchmark, window)
    phrases = next(blocks)
    # Further blocks follow in the same pass over the documents, without a shuffle.
    for following in blocks:
        found, phrases = _search(found, phrases, last=False), following
    return _search(found, phrases, last=True)


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows, with all their columns, in whose text no test phrase occurs."""

    def free_of(phrases: Phrases):
        def free(texts):
            return ~np.isin(np.arange(len(texts)), phrases.find_in(texts)[1])

        return free

    for phrases in benchmark_blocks(benchmark, window):
        docs = filter_texts(docs, partial(free_of, phrases))
    return docs


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how many of its words quote the benchmark and which items they come from."""
    found = find_benchmark_passages(read_corpus_table(spark, folder, "documents"), read_corpus_table(spark, folder, "benchmark"))
    hit = F.aggregate("spans", F.struct(F.lit(0).cast("long").alias("sum"), F.lit(-1).cast("long").alias("sign")), _add_edge, lambda a: a["sum"])
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def _add_edge(total: Column, edge: Column) -> Column:
    """Starts count negative and ends positive, which sums up to the covered length."""
    return F.struct((total["sum"] + total["sign"] * edge).alias("sum"), (-total["sign"]).alias("sign"))
