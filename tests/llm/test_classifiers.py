"""Held-out accuracy of the trained models on made-up texts, and their behaviour on odd rows."""

import random
import re

import numpy as np

from cardwatch.llm import personal_data, quality, toxicity
from tests.llm.rows import ODD, documents, prose


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(4)
    # Invented insults with varying endings, so that only parts of words tell.
    texts, toxic = [], []
    for i in range(400):
        words = prose(i, rng.randint(20, 200)).split()
        toxic.append(i % 4 == 0)
        if toxic[-1]:
            words[rng.randrange(len(words))] = rng.choice(["grumpfk", "zwackbu"]) + rng.choice(["en", "o", "is"])
        texts.append(" ".join(words))
    model = toxicity.fit(texts[:300], np.array(toxic[:300], int))
    rows = {r.doc_id: r for r in toxicity.toxicity_scores(documents(spark, texts[300:] + ODD), model).collect()}
    assert np.mean([rows[i + 1].predicted == toxic[300 + i] for i in range(100)]) >= 0.97
    assert all(0 <= rows[100 + i].score <= 1 and not rows[100 + i].predicted for i in range(1, len(ODD) + 1))
    assert toxicity.without_toxic(documents(spark, texts[300:]), model).columns == ["doc_id", "text", "kept", "spans"]


def test_quality_on_held_out_texts(spark):
    texts = [prose(i, 80) if i % 2 else " ".join(f"{w.upper()}!!" for w in prose(i, 60).split()) for i in range(300)]
    good = np.arange(300) % 2
    model = quality.fit_trees(np.array([quality.statistics(t) for t in texts[:200]]), good[:200])
    rows = {r.doc_id: r for r in quality.quality_scores(documents(spark, texts[200:] + ODD), model).collect()}
    assert np.mean([rows[i + 1].predicted == good[200 + i] for i in range(100)]) >= 0.97
    assert all(0 <= r.score <= 1 for r in rows.values()) and len(rows) == 100 + len(ODD)


def test_labels_of_one_kind_or_none_still_give_scores():
    assert toxicity.fit([], np.empty(0, int)).score(["a"]).tolist() == [0.5]
    assert (toxicity.fit(["a", "b"], np.array([0, 0])).score(["a", ""]) < 0.5).all()


def test_rules_equal_plain_patterns():
    plain = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]
    rng = random.Random(2)
    for _ in range(5000):
        text = "".join(rng.choice("a1.2@+- ()b34@.-0") for _ in range(rng.randrange(40)))
        accepted, refused = personal_data.rule_spans(text)
        assert sorted(accepted + refused) == sorted((k, *m.span()) for k, p in enumerate(plain) for m in re.finditer(p, text))
    # Card numbers from public test ranges: the second one fails its checksum.
    assert personal_data.rule_spans("4111 1111 1111 1111 / 4111 1111 1111 1112")[0] == [(2, 0, 19)]


def test_tagger_learns_labelled_spans_and_adds_to_the_rules(spark):
    rng = random.Random(6)

    def text(i):
        # Invented addresses and numbers.
        items = [f"{prose(i, 1)}.{rng.randint(10, 99)}@mail.example.com", f"+1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}", f"v{rng.randint(1, 9)}"]
        return f"{prose(i, 12)} {rng.choice(items)} {prose(i + 1, 12)} {rng.choice(items)} {prose(i + 2, 9)}"

    texts = [text(i) for i in range(500)]
    tagger = personal_data.train_tagger(texts[:400], [personal_data.rule_spans(t)[0] for t in texts[:400]])
    found = personal_data.tagged_spans(tagger, texts[400:])
    wanted = [personal_data.rule_spans(t)[0] for t in texts[400:]]
    right = sum(len(set(f) & set(w)) for f, w in zip(found, wanted, strict=True))
    assert right >= 0.85 * sum(map(len, wanted)) and right >= 0.85 * sum(map(len, found))
    rows = personal_data.find_personal_data(documents(spark, [*ODD, "mail jo@example.com now"]), tagger).collect()
    assert [r.n_email for r in rows] == [0] * len(ODD) + [1] and "email:5:19" in rows[-1].spans


def test_reconciled_spans_do_not_overlap():
    assert personal_data.reconcile([(0, 0, 10, 0.98), (3, 5, 20, 0.99), (0, 10, 15, 0.98)]) == [(0, 0, 10), (0, 10, 15)]
    assert personal_data.reconcile([]) == []


def test_copies_take_one_place_in_the_sample(spark):
    texts = ["mail a@b.example"] * 50 + [f"call {i}" for i in range(9)] + [None, "", "no sign of it"]
    assert len(personal_data.sampled_texts(documents(spark, texts), 100)) == 10
    assert len(personal_data.sampled_texts(documents(spark, texts), 4)) == 4
    assert personal_data.sampled_texts(documents(spark, [None, "none"]), 4) == []
