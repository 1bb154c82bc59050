"""Groups of reworded copies against brute force, on made-up texts."""

import random

from cardwatch.llm import blocks, reworded_copies
from cardwatch.llm.texts import stored
from tests.llm.rows import ODD, documents, prose


def _reworded(seed, count, words=120, most=9):
    """One text with up to ``most`` words exchanged each time."""
    rng, own = random.Random(seed), prose(seed, words).split()
    texts = []
    for k in range(count):
        text = list(own)
        for _ in range(rng.randrange(most)):
            text[rng.randrange(words)] = f"new{k}"
        texts.append(" ".join(text))
    return texts


def _groups(texts):
    sets = []
    for text in texts:
        words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
        sets.append({tuple(words[i : i + 2]) for i in range(max(1, len(words) - 1))} if words else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return [len(s) for s in sets], group


def test_groups_equal_brute_force(spark, monkeypatch):
    # Texts that share three quarters of a passage fill the same table buckets without being linked.
    passage = prose(50, 100)
    mixed = [f"{passage} {prose(60 + i, 22)}" for i in range(12)]
    texts = [*ODD, "two words", "Two\tWORDS", "word", *_reworded(1, 15), *_reworded(2, 10, most=14), *mixed, *mixed[:2], mixed[3] + " more"]
    sizes, group = _groups(texts)
    for block in (1000, 4):
        monkeypatch.setattr(blocks, "BLOCK", block)
        rows = {r.doc_id: r for r in reworded_copies.reworded_copies(documents(spark, texts)).collect()}
        got = [(rows[i].n_shingles, rows[i].component_id, rows[i].kept) for i in range(1, len(texts) + 1)]
        assert got == [(n, g + 1, g == i) for i, (n, g) in enumerate(zip(sizes, group, strict=True))]


def test_repeated_rows_and_empty_tables(spark):
    docs = documents(spark, ["one two three", None])
    assert sorted(map(tuple, reworded_copies.reworded_copies(docs.union(docs)).collect())) == [(1, 2, 1, True)] * 2 + [(2, 0, 2, True)] * 2
    assert reworded_copies.reworded_copies(documents(spark, [])).count() == 0


def test_members_of_different_groups_meet_in_some_unit(spark, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK", 4)
    # One large group with three strangers, two even groups, and a group by itself.
    rows = [(1, i, 0) for i in range(40)] + [(1, 100 + i, 100 + i) for i in range(3)] + [(2, i, i % 2) for i in range(18)] + [(3, i, 7) for i in range(9)]
    dealt = blocks.between_groups(spark.createDataFrame(rows, "key int, doc_id long, root long"), "key").collect()
    units = {}
    for row in dealt:
        units.setdefault((row.key, row.unit), []).append((row.doc_id, row.root))
    met = {(key, a, b) for (key, _), members in units.items() for a, p in members for b, q in members if p != q}
    assert met == {(k, a, b) for k, a, p in rows for j, b, q in rows if k == j and p != q}
    assert sum(row.key == 1 and row.root == 0 for row in dealt) == 40
    assert not any(row.key == 3 for row in dealt)


def test_large_intermediate_results_are_not_gathered_for_a_join(spark):
    # The files take less than 2 MB, which Spark would send to every executor through the driver.
    large = stored(spark.range(150_000), "test-large")
    small = stored(spark.range(10), "test-small")
    plan = lambda joined: joined._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" not in plan(spark.range(10_000_000).join(large, "id"))
    assert "Broadcast" in plan(spark.range(10_000_000).join(small, "id"))
    assert large.join(small, "id").count() == 10
