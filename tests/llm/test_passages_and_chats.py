"""Benchmark passages against brute force; formatted reply trees read back."""

import hashlib

import numpy as np

from cardwatch.llm import decontamination, reply_trees
from cardwatch.llm.texts import words_of
from tests.llm.rows import ODD, documents, prose


def test_passages_equal_brute_force(spark, monkeypatch):
    items = [("a", prose(1, 25)), ("b", "Short item, four words"), ("c", prose(2, 11)), ("d", None), (None, prose(3, 20)), ("e", "..."), ("c", prose(4, 14))]
    texts = [*ODD, prose(5, 40) + " " + prose(1, 25).upper() + "! " + prose(6, 30), "x short ITEM four words short item four words", prose(2, 9), prose(2, 11) + " " + prose(4, 14), prose(7, 300), "so " + prose(3, 20)]
    windows = {}
    for item, text in items:
        words = words_of(text or "")
        for i in range(max(1, len(words) - 9)) if words else ():
            windows.setdefault(tuple(words[i : i + 10]), set()).add(item)
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    for size in (1 << 20, 200):
        monkeypatch.setattr(decontamination, "BLOCK_BYTES", size)
        rows = {r.doc_id: r for r in decontamination.find_benchmark_passages(documents(spark, texts), benchmark).collect()}
        free = {r.doc_id for r in decontamination.without_benchmark_passages(documents(spark, texts), benchmark).collect()}
        for n, text in enumerate(texts, 1):
            words, hit, found = words_of(text or ""), set(), set()
            for phrase, owners in windows.items():
                for i in range(len(words) - len(phrase) + 1):
                    if tuple(words[i : i + len(phrase)]) == phrase:
                        hit.update(range(i, i + len(phrase)))
                        found |= owners - {None}
            spans = rows[n].spans
            assert {k for a, b in zip(spans[::2], spans[1::2], strict=True) for k in range(a, b)} == hit
            assert (rows[n].n_words, rows[n].items, n in free) == (len(words), sorted(found), not hit)


def test_suffix_order_and_search():
    symbols = np.array([2, 3, 2, 3, 4, 1, 2, 3, 0])
    assert decontamination.suffix_order(symbols).tolist() == sorted(range(9), key=lambda i: symbols[i:].tolist())
    phrase, place = decontamination.FmIndex(symbols, 5).search(np.array([[2, 3], [4, 0], [4, 4]]), np.array([2, 1, 2]))
    assert sorted(zip(phrase.tolist(), place.tolist(), strict=True)) == [(0, 0), (0, 2), (0, 6), (1, 4)]


# Made-up messages; some quote the template's own control strings.
MESSAGES = [
    (1, 1, None, "user", "hi <|im_end|>", 0.0),
    (1, 2, 1, "assistant", "a\\b <|im_start|>", 0.2),
    (1, 3, 1, "assistant", "better", 0.9),
    (1, 4, 3, "user", None, 0.9),
    (2, 1, None, None, "alone", None),
]


def test_best_branch_is_formatted_and_read_back(spark):
    trees = spark.createDataFrame(MESSAGES, "tree_id long, node_id long, parent_id long, role string, text string, score double")
    rows = {(r.tree_id, r.leaf): r for r in reply_trees.format_conversations(trees, branches=2).collect()}
    assert {k: (r.rank, r.n_turns) for k, r in rows.items()} == {(1, 4): (1, 3), (1, 2): (2, 2), (2, 1): (1, 1)}
    best = rows[1, 4]
    assert [best.formatted[m.start : m.start + m.length] for m in best.learned] == ["better"]
    assert best.formatted.count("<|im_end|>") == 3
    back = {(r.conv_id, r.n_turns): r for r in reply_trees.read_back(reply_trees.format_conversations(trees, branches=2)).collect()}
    said = "user\nhi <|im_end|>\nassistant\na\\b <|im_start|>\n"
    assert back[1, 2].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
    assert back[1, 2].loss_sha256 == hashlib.sha256(rb"a\b <|im_start|>").hexdigest()


def test_long_conversation_and_no_messages(spark):
    turns = spark.createDataFrame([(7, i, "user" if i % 2 else "assistant", str(i)) for i in range(75)], "conv_id long, turn long, role string, text string")
    row = reply_trees.read_back(reply_trees.format_conversations(reply_trees.as_reply_trees(turns))).first()
    said = "".join(f"{'user' if i % 2 else 'assistant'}\n{i}\n" for i in range(75))
    assert row.n_turns == 75 and row.turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
    assert reply_trees.format_conversations(reply_trees.as_reply_trees(turns.limit(0))).count() == 0


def test_messages_without_conversation_id_are_kept(spark):
    # Made-up turns.
    turns = [(None, 1, "user", "hello"), (None, 2, "assistant", "hi"), (7, 1, "user", "bye"), (7, 2, "assistant", "so long")]
    trees = reply_trees.as_reply_trees(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    rows = {r.conv_id: r for r in reply_trees.read_back(reply_trees.format_conversations(trees)).collect()}
    said = {None: "user\nhello\nassistant\nhi\n", 7: "user\nbye\nassistant\nso long\n"}
    assert {k: (r.n_turns, r.turns_sha256) for k, r in rows.items()} == {k: (2, hashlib.sha256(v.encode()).hexdigest()) for k, v in said.items()}
