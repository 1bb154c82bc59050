"""Token counts of whole texts under a byte-pair vocabulary."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cardwatch.llm.byte_pairs import BytePairs, TextEncoder
from cardwatch.llm.texts import map_texts, read_corpus_table

VOCABULARY = "byte_bpe_50k.json"


def vocabulary(path: str | None = None) -> BytePairs:
    """The merges of a tokenizer file, by default the one in the folder that ``TOKENIZER_DIR`` names."""
    return BytePairs(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


def token_counts(docs: DataFrame, pairs: BytePairs, limit: int = 1024) -> DataFrame:
    """Count bytes and tokens of each text and tell which texts exceed a context of ``limit`` tokens.

    No begin or end token is added and nothing is cut.  A null text counts as
    empty (0 bytes, 0 tokens); repeated rows are counted row by row; other
    columns are not read.
    """

    def make():
        encoder = TextEncoder(pairs)

        def count(ids, texts):
            tokens = encoder.counts(texts)
            return ids, [len(t.encode()) for t in texts], tokens, tokens > limit

        return count

    return map_texts(docs, ["doc_id", "text"], make, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document, for budgeting training tokens and finding texts beyond the context length."""
    return token_counts(read_corpus_table(spark, folder, "documents"), vocabulary())
