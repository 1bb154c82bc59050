"""Small made-up documents with odd rows: null and empty texts, repeated rows, extra columns."""

import random

SCHEMA = "doc_id long, text string, kept boolean, spans string"


def documents(spark, texts, first=1):
    """One row per text; the extra columns carry names that operators use themselves."""
    rows = [(first + i, t, None, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(seed, words, letters="aeilnorst"):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 8))) for _ in range(words))


ODD = [None, "", " ", "\n\t", "é", "日本語 🙂", "a", "Zürich ÉCOLE", "x" * 5000, "<|endoftext|>", "\x00\x01"]
