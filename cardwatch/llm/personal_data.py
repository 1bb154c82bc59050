"""Finds e-mail addresses, IP addresses, card numbers and phone numbers in whole texts.

Fixed rules find the standard forms.  A character-level tagger (bidirectional
LSTM with CRF) learns from spans that the rules label and adds what they miss,
such as phone numbers without a country code.  It reads overlapping windows
around every digit and @, since none of these kinds does without both.
"""

from __future__ import annotations

import re
from hashlib import sha256

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.char_tagger import Tagger
from cardwatch.llm.texts import map_texts, read_corpus_table

KINDS = ("email", "ip", "card", "phone")
# Labelled texts that the tagger learns from at most, and the windows taken from them.
SAMPLE, LEARNED_WINDOWS = 3_000, 3_000
WIDTH, STEP = 72, 24
# Mean probability of its tags from which a span of the tagger counts.
CONFIDENT = 0.97

# Leftmost matches without backtracking over digits, so the time stays linear on long runs of them.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_HOST = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_NAME_END = re.compile(r"[A-Za-z0-9._%+-]*+")
_TRIGGER = re.compile(r"[0-9@]")

Span = tuple[int, int, int]


def _emails(text: str) -> list[tuple[int, int]]:
    """Addresses around each @: the name reaches back as far as its signs go, but not into the address before."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        name = _NAME_END.match(text[free:at][::-1])
        host = _HOST.match(text, at + 1)
        if name.end() and host:
            found.append((at - name.end(), host.end()))
            free = host.end()
        else:
            free = at + 1
        at = text.find("@", free)
    return found


def _passes_luhn(digits: str) -> bool:
    double = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in double)) % 10 == 0


def _holds(kind: int, match: str) -> bool:
    if kind == 1:
        return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in match.split("."))
    count = sum(map(match.count, "0123456789"))
    if kind == 2:
        return 16 <= count <= 19 and _passes_luhn(re.sub("[^0-9]", "", match))
    return 8 <= count <= 15


def rule_spans(text: str) -> tuple[list[Span], list[Span]]:
    """Spans (kind, start, end) that the rules accept, and those that look right but fail their check."""
    accepted = [(0, a, b) for a, b in _emails(text)]
    refused: list[Span] = []
    if _TRIGGER.search(text):
        for kind, pattern in ((1, _IP), (2, _CARD), (3, _PHONE)):
            for m in pattern.finditer(text):
                (accepted if _holds(kind, m[0]) else refused).append((kind, m.start(), m.end()))
    return accepted, refused


# Character classes of the tagger: some signs for themselves, then digits, small and capital letters, all else, and padding.
_SIGNS = "@._%+-() :/=\"'\n"
_OTHER, _PAD = len(_SIGNS) + 3, len(_SIGNS) + 4
_CLASS = np.full(128, _OTHER)
_CLASS[48:58], _CLASS[97:123], _CLASS[65:91] = range(len(_SIGNS), len(_SIGNS) + 1), len(_SIGNS) + 1, len(_SIGNS) + 2
_CLASS[[ord(c) for c in _SIGNS]] = range(len(_SIGNS))


def _classes(text: str) -> np.ndarray:
    chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    return np.where(chars < 128, _CLASS[np.minimum(chars, 127)], _OTHER)


def _window_starts(text: str) -> list[int]:
    """Windows on a fixed grid that hold a digit or an @; each place of a text lies in three windows of the grid."""
    starts: set[int] = set()
    for m in _TRIGGER.finditer(text):
        cell = m.start() // STEP
        starts.update(((cell - 2) * STEP, (cell - 1) * STEP, cell * STEP))
    return sorted(starts)


def _cut(values: np.ndarray, starts: list[int], fill: int) -> np.ndarray:
    padded = np.concatenate([np.full(WIDTH, fill), values, np.full(WIDTH, fill)])
    return np.lib.stride_tricks.sliding_window_view(padded, WIDTH)[np.array(starts, np.int64) + WIDTH]


def train_tagger(texts: list[str], spans: list[list[Span]], seed: int = 5) -> Tagger:
    """Learn from labelled spans.  Of every third phone number the country code is cut off, so that national forms are known too."""
    xs, ys = [np.empty((0, WIDTH), np.int64)], [np.empty((0, WIDTH), np.int64)]
    phones = 0
    for text, own in zip(texts, spans, strict=True):
        tags, kept = np.zeros(len(text), np.int64), np.ones(len(text), bool)
        for kind, a, b in own:
            if kind == 3:
                phones += 1
                code = re.match(r"\+[0-9]+ +", text[a:b]) if phones % 3 == 0 else None
                if code:
                    kept[a : a + code.end()] = False
                    a += code.end()
            tags[a:b] = 2 * kind + 2
            tags[a] = 2 * kind + 1
        starts = _window_starts(text)
        if starts:
            xs.append(_cut(_classes(text)[kept], [s for s in starts if s <= kept.sum()], _PAD))
            ys.append(_cut(tags[kept], [s for s in starts if s <= kept.sum()], 0))
    x, y = np.concatenate(xs), np.concatenate(ys)
    chosen = np.random.default_rng(seed).permutation(len(x))[:LEARNED_WINDOWS]
    return Tagger(_PAD + 1, 2 * len(KINDS) + 1).fit(x[chosen], y[chosen])


def _window_spans(tags: np.ndarray, likely: np.ndarray) -> list[tuple[int, int, int, float]]:
    """Complete spans of one window; one that touches the edge is left to the neighbouring window."""
    found, begins = [], np.flatnonzero(tags % 2 == 1)
    for a in begins.tolist():
        b = a + 1
        while b < len(tags) and tags[b] == tags[a] + 1:
            b += 1
        sure = float(likely[a:b].mean())
        if a > 0 and b < len(tags) and sure >= CONFIDENT:
            found.append((int(tags[a]) // 2, a, b, sure))
    return found


def reconcile(found: list[tuple[int, int, int, float]]) -> list[Span]:
    """Of all spans that the windows of a text propose, the set without overlaps whose probabilities add up to most."""
    found = sorted(set(found), key=lambda s: (s[2], s[1], s[0]))
    ends = [s[2] for s in found]
    best: list[tuple[float, int]] = [(0.0, 0)]
    for i, (_, start, _, sure) in enumerate(found):
        free = int(np.searchsorted(ends[:i], start, side="right"))
        best.append(max((best[i][0], -1), (best[free][0] + sure, free)))
    chosen, i = [], len(found)
    while i:
        if best[i][1] < 0:
            i -= 1
        else:
            chosen.append(found[i - 1][:3])
            i = best[i][1]
    return chosen[::-1]


def tagged_spans(tagger: Tagger, texts: list[str]) -> list[list[Span]]:
    """Spans that the tagger finds in each text, all windows of the batch read together."""
    owner, starts, windows = [], [], [np.empty((0, WIDTH), np.int64)]
    for i, text in enumerate(texts):
        own = _window_starts(text)
        if own:
            owner += [i] * len(own)
            starts += own
            windows.append(_cut(_classes(text), own, _PAD))
    x = np.concatenate(windows)
    proposed: list[list] = [[] for _ in texts]
    for at in range(0, len(x), 512):
        tags, likely = tagger.tag(x[at : at + 512])
        for k in np.flatnonzero(tags.any(1)).tolist():
            shift = starts[at + k]
            proposed[owner[at + k]] += [(kind, a + shift, b + shift, sure) for kind, a, b, sure in _window_spans(tags[k], likely[k])]
    return [reconcile(p) for p in proposed]


def _overlaps(span: Span, others: list[Span], same_kind: bool) -> bool:
    return any(span[1] < b and a < span[2] and (kind == span[0] or not same_kind) for kind, a, b in others)


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Per row ``doc_id``, the counts and digest of the spans found by rules, and ``spans`` with those of the tagger added.

    Spans read ``kind:start:end`` in characters, ordered by kind and start and
    joined by commas.  The tagger adds a span only where no rule accepted one
    and the rule of its kind did not refuse one.  Null and empty texts have no
    spans, repeated rows are read row by row, and other columns are not read.
    """

    def make():
        def find(ids, texts):
            out = []
            for doc, text, added in zip(ids, texts, tagged_spans(tagger, texts), strict=True):
                accepted, refused = rule_spans(text)
                added = [s for s in added if not _overlaps(s, accepted, False) and not _overlaps(s, refused, True)]
                counts = [sum(s[0] == k for s in accepted) for k in range(len(KINDS))]
                out.append((doc, *counts, sha256(_written(accepted).encode()).hexdigest(), _written(accepted + added)))
            return zip(*out, strict=True)

        return find

    return map_texts(docs, ["doc_id", "text"], make, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")


def _written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{a}:{b}" for kind, a, b in sorted(spans))


def sampled_texts(docs: DataFrame, most: int) -> list[str]:
    """Up to ``most`` different texts that hold a digit or an @, chosen by hash.

    The hashes are cut off within the cluster first, so that only the chosen texts reach the driver.
    """
    marked = docs.where(F.col("text").rlike("[0-9@]")).select(F.xxhash64("text").alias("order"), "text")
    last = marked.select("order").distinct().orderBy("order").limit(most).agg(F.max("order").alias("last")).first().last
    if last is None:
        return []
    chosen = marked.where(F.col("order") <= last).groupBy("order").agg(F.min("text").alias("text"))
    return [r.text for r in sorted(chosen.collect())]


def train_on_rules(docs: DataFrame) -> Tagger:
    """Label a bounded sample of texts by the rules and learn from it."""
    texts = sampled_texts(docs, SAMPLE)
    return train_tagger(texts, [rule_spans(t)[0] for t in texts])


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, for masking before training."""
    docs = read_corpus_table(spark, folder, "documents")
    return find_personal_data(docs, train_on_rules(docs))
