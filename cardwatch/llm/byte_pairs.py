"""Byte-level byte-pair encoding with numpy: many pre-tokens are merged at once.

A tokenizer file in the JSON layout of the ``tokenizers`` library gives the
vocabulary and the ranked merges.  Texts are split into pre-tokens; those that
have not been seen yet lie in one flat array (a ragged array with sequence
numbers), and each round applies every sequence's lowest-ranked pair at the
same time until no pair is left.
"""

from __future__ import annotations

import json
import re
from functools import cache

import numpy as np
import regex

from cardwatch.llm.texts import run_hashes

NO_PAIR = np.int32(2**31 - 1)

# Classes of characters that the split of byte-level vocabularies tells apart, and the mark between two texts.
OTHER, LETTER, NUMBER, SPACE, BREAK = range(5)
MARK = 0x110000

# Endings that stay together with their apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Pre-tokens remembered per task; the memory is emptied when it is full, which changes no result.
REMEMBERED = 2_000_000


@cache
def _character_classes() -> np.ndarray:
    classes = np.zeros(MARK + 1, np.uint8)
    classes[MARK] = BREAK
    for low, high in ((0, 0xD800), (0xE000, MARK)):
        block = np.arange(low, high, dtype="<u4").tobytes().decode("utf-32-le")
        for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
            for found in regex.finditer(pattern, block):
                classes[low + found.start() : low + found.end()] = kind
    return classes


def piece_starts(chars: np.ndarray) -> np.ndarray:
    """Where pre-tokens start: contractions, words, numbers, other signs, white space.

    ``chars`` holds code points with ``MARK`` after each text.  One blank goes
    with the word, number or signs that follow it; of a longer run of white
    space the last character stands apart.
    """
    kind = _character_classes()[chars]
    start = np.empty(len(chars), bool)
    start[0] = True
    start[1:] = kind[1:] != kind[:-1]
    space, blank = kind == SPACE, chars == 32
    before_word = np.zeros(len(chars), bool)
    before_word[:-1] = space[:-1] & (kind[1:] != SPACE) & (kind[1:] != BREAK)
    start |= before_word
    start[1:] &= ~(before_word[:-1] & blank[:-1])
    start[kind == BREAK] = True
    quotes = np.flatnonzero((chars == 39) & start)
    for ending in CONTRACTIONS:
        at = quotes[quotes + len(ending) < len(chars)]
        for i, letter in enumerate(ending, 1):
            at = at[chars[at + i] == ord(letter)]
        start[at + 1] = False
        start[at + 1 + len(ending)] = True
    return np.flatnonzero(start)


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the vocabulary file."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairs:
    """Ranked merges as sorted arrays; small enough (about 1 MB) to travel with every task."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab = spec["model"]["vocab"]
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        left = np.array([vocab[a] for a, _ in merges], np.int64)
        right = np.array([vocab[b] for _, b in merges], np.int64)
        keys = left << 32 | right
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int32)
        self.byte_ids = np.zeros(256, np.int32)
        for letter, byte in _byte_letters().items():
            self.byte_ids[byte] = vocab[letter]
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self.keys, wanted)
        at[at == len(self.keys)] = 0
        return np.where(self.keys[at] == wanted, self.ranks[at], NO_PAIR)

    def merge(self, chars: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all pieces, one after the other, and the number of ids of each piece.

        ``chars`` holds the code points of the pieces without gaps, ``lengths`` the characters of each.
        """
        ids = self.byte_ids[np.frombuffer(chars.astype("<u4").tobytes().decode("utf-32-le").encode(), np.uint8)]
        widths = 1 + (chars > 0x7F).astype(np.int8) + (chars > 0x7FF) + (chars > 0xFFFF)
        seq = np.repeat(np.repeat(np.arange(len(lengths), dtype=np.int32), lengths), widths)
        done_ids, done_seq = [ids[:0]], [seq[:0]]
        rank = np.full(len(ids), NO_PAIR, np.int32)
        if len(ids) > 1:
            rank[:-1] = np.where(seq[1:] == seq[:-1], self._rank(ids[:-1], ids[1:]), NO_PAIR)
        while len(ids):
            starts = np.flatnonzero(np.r_[True, seq[1:] != seq[:-1]])
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.r_[starts, len(seq)]))
            finished = lowest == NO_PAIR
            if finished.any():
                done_ids.append(ids[finished])
                done_seq.append(seq[finished])
                going = ~finished
                ids, seq, rank, lowest = ids[going], seq[going], rank[going], lowest[going]
                if not len(ids):
                    break
            at = np.flatnonzero(rank == lowest)
            # Of pairs that overlap (x x x), every other one merges, from the left.
            order = np.arange(len(at))
            run = np.maximum.accumulate(np.where(np.r_[True, np.diff(at) != 1], order, 0))
            at = at[(order - run) % 2 == 0]
            ids[at] = self.merged[rank[at]]
            stays = np.ones(len(ids), bool)
            stays[at + 1] = False
            ids, seq, rank = ids[stays], seq[stays], rank[stays]
            at -= np.arange(len(at))
            changed = np.concatenate([at, at[at > 0] - 1])
            after = np.minimum(changed + 1, len(ids) - 1)
            joined = (after > changed) & (seq[after] == seq[changed])
            rank[changed] = np.where(joined, self._rank(ids[changed], ids[after]), NO_PAIR)
        ids, seq = np.concatenate(done_ids), np.concatenate(done_seq)
        return ids[np.argsort(seq, kind="stable")], np.bincount(seq, minlength=len(lengths))


class TextEncoder:
    """Encodes batches of whole texts; remembers the ids of pre-tokens so that only new ones are merged.

    A pre-token is known by a 64-bit hash of its characters.  The string of a
    special token inside a text is that token, as the library reads it by default.
    """

    def __init__(self, pairs: BytePairs):
        self.pairs = pairs
        self.special = re.compile("|".join(map(re.escape, pairs.special))) if pairs.special else None
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.empty(0, np.uint64)
        self.first = self.count = np.empty(0, np.int64)
        self.ids = np.empty(0, np.int32)

    def _flatten(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Code points with a mark after each text or part of one, the ids of special tokens, and each part's text."""
        parts, special, owner = [], [], []
        for i, text in enumerate(texts):
            at = 0
            for found in self.special.finditer(text) if self.special else ():
                parts.append(text[at : found.start()])
                special.append(self.pairs.special[found[0]])
                owner.append(i)
                at = found.end()
            parts.append(text[at:] if at else text)
            special.append(-1)
            owner.append(i)
        lengths = np.fromiter(map(len, parts), np.int64, len(parts))
        chars = np.full(lengths.sum() + len(parts), MARK, np.uint32)
        inside = np.ones(len(chars), bool)
        inside[np.cumsum(lengths + 1) - 1] = False
        chars[inside] = np.frombuffer("".join(parts).encode("utf-32-le"), "<u4")
        return chars, np.array(special), np.array(owner)

    def _learn(self, hashes: np.ndarray, chars: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> None:
        inner = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        ids, counts = self.pairs.merge(chars[np.repeat(starts, lengths) + inner], lengths)
        first = len(self.ids) + np.cumsum(counts) - counts
        known = np.concatenate([self.hashes, hashes])
        order = np.argsort(known, kind="stable")
        self.hashes = known[order]
        self.first = np.concatenate([self.first, first])[order]
        self.count = np.concatenate([self.count, counts])[order]
        self.ids = np.concatenate([self.ids, ids])

    def _known(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Per pre-token of the batch: its place in the memory (-1: a mark) and its text; also the special ids at the marks."""
        if len(self.hashes) > REMEMBERED:
            self._forget()
        chars, special, owner = self._flatten(texts)
        starts = piece_starts(chars)
        lengths = np.diff(np.r_[starts, len(chars)])
        hashes = run_hashes(chars, starts, lengths)
        marks = chars[starts] == MARK
        unique, sample, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.hashes, unique)
        new = np.ones(len(unique), bool)
        inside = at < len(self.hashes)
        new[inside] = self.hashes[at[inside]] != unique[inside]
        new &= ~marks[sample]
        if new.any():
            self._learn(unique[new], chars, starts[sample[new]], lengths[sample[new]])
            at = np.searchsorted(self.hashes, unique)
        at[marks[sample]] = -1
        part = np.cumsum(marks) - marks
        return at[inverse], owner[part], marks, special

    def counts(self, texts: list[str]) -> np.ndarray:
        """Number of tokens of each text."""
        at, owner, marks, special = self._known(texts)
        tokens = np.where(marks, 0, self.count[at])
        tokens[marks] = special >= 0
        return np.bincount(owner, tokens, len(texts)).astype(np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts, one after the other, and the number of ids of each text."""
        at, owner, marks, special = self._known(texts)
        count, first = self.count[at], self.first[at]
        count[marks] = special >= 0
        first[marks] = 0
        place = np.cumsum(count) - count
        ids = self.ids[np.repeat(first - place, count) + np.arange(count.sum())]
        ids[place[marks][special >= 0]] = special[special >= 0]
        return ids, np.bincount(owner, count, len(texts)).astype(np.int64)
