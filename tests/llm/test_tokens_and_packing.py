"""Token counts and ids equal those of the tokenizers library; packing loses nothing and wastes little."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cardwatch.llm import packing, token_counts
from cardwatch.llm.byte_pairs import TextEncoder
from tests.llm.rows import ODD, documents, prose


@pytest.fixture(scope="module")
def pairs():
    return token_counts.vocabulary()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY))


def _texts():
    rng = random.Random(3)
    signs = "ab c1'é\n<|>🙂sxrevl't  "
    return ODD + ["".join(rng.choice(signs) for _ in range(rng.randrange(60))) for _ in range(500)] + [prose(1, 3000), " " * 999, "aaaa" * 700]


def test_counts_equal_the_library(spark, pairs, library):
    texts = _texts()
    rows = {r.doc_id: r for r in token_counts.token_counts(documents(spark, texts), pairs, limit=100).collect()}
    for i, text in enumerate(texts, 1):
        tokens = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (rows[i].n_tokens, rows[i].n_bytes, rows[i].over_limit) == (tokens, len((text or "").encode()), tokens > 100)


def test_packed_pieces_give_the_documents_back(spark, pairs, library):
    texts = _texts()
    packed = packing.pack(packing.token_pieces(documents(spark, texts).repartition(9), pairs, 64, keep_ids=True), 64)
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for r in packed.collect():
        assert zlib.crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length
        by_document[r.doc_id].append((r.start, r.piece, r.length, bytes(r.ids)))
        by_sequence[r.sequence_id].append((r.offset, r.length, bytes(r.ids)))
    for i, text in enumerate(texts, 1):
        ids = np.frombuffer(b"".join(p[3] for p in sorted(by_document[i])), "<u4").tolist()
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, packing.END_OF_DOCUMENT]
        assert all(p[2] == 64 for p in sorted(by_document[i])[1:])
    for parts in by_sequence.values():
        ends = [0, *np.cumsum([length for _, length, _ in sorted(parts)]).tolist()]
        assert [offset for offset, *_ in sorted(parts)] == ends[:-1] and ends[-1] <= 64
    total = sum(length for parts in by_sequence.values() for _, length, _ in parts)
    assert len(by_sequence) <= 1.05 * total / 64 + 1
    joined = {r.sequence_id: bytes(r.ids) for r in packing.assemble(packed).collect()}
    assert joined == {k: b"".join(ids for *_, ids in sorted(parts)) for k, parts in by_sequence.items()}


def test_best_fit_takes_the_tightest_bin():
    bins, offsets, filled = packing.best_fit(np.array([6, 5, 4, 3, 2]), 10)
    assert bins.tolist() == [0, 1, 0, 1, 1] and offsets.tolist() == [0, 0, 6, 5, 8] and filled.tolist() == [10, 10]


def test_short_pieces_fill_the_room_beside_long_ones_of_other_files(spark):
    # Two long pieces never share a sequence; three short ones fit beside each, but stand in partitions of their own.
    length = F.when(F.col("id") < 2000, 1100 + F.col("id") % 201).otherwise(150 + F.col("id") % 101)
    pieces = spark.range(0, 8000, 1, 4).select("id", length.cast("long").alias("length"))
    packed = packing.pack(pieces).collect()
    assert sorted(r.id for r in packed) == list(range(8000))
    assert len({r.sequence_id for r in packed}) <= 2020


def test_no_documents(spark, pairs):
    assert packing.pack_documents(documents(spark, []), pairs).count() == 0
    assert token_counts.token_counts(documents(spark, []), pairs).count() == 0


def test_long_words_that_differ_in_two_characters_keep_their_own_tokens(pairs, library):
    # Made up so that a hash which adds a character to its place takes the words for equal.
    words = [chr(0x20001) + "a" * 255 + chr(0x6D00), chr(0x20000) + "a" * 255 + chr(0x6D01)]
    ids, counts = TextEncoder(pairs).encode(words)
    assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == [library.encode(w, add_special_tokens=False).ids for w in words]
