"""Hot keys: one card holding a third of all rows, many orphan keys; results checked by brute force."""

import datetime as dt
import random
from decimal import Decimal

from cardwatch.operators import ingest
from cardwatch.operators.behaviour import new_category_purchases, rolling_velocity
from tests.rows import card, cards, transactions, txn


def _skewed_rows(n=3000, seed=11):
    rng = random.Random(seed)
    start = dt.datetime(2023, 3, 1)
    rows = []
    for i in range(n):
        card_id = 1 if i % 3 == 0 else rng.randint(2, 40)
        when = start + dt.timedelta(seconds=rng.randint(0, 20 * 86400))
        rows.append(txn(i, when.strftime("%Y-%m-%d %H:%M:%S"), card_id, f"${rng.randint(1, 9999) / 100:.2f}", mcc=rng.choice([5411, 5812, 5541, 5735])))
    return rows


def test_rolling_velocity_with_a_hot_card(spark):
    rows = _skewed_rows()
    got = {r.id: (r.n_24h, r.amount_24h) for r in rolling_velocity(ingest.valid_transactions(transactions(spark, rows))).collect()}
    parsed = [(r[0], r[2], dt.datetime.strptime(r[1], "%Y-%m-%d %H:%M:%S"), Decimal(r[3][1:])) for r in rows]
    for i, c, t, _ in parsed[:300]:
        window = [a for (_, c2, t2, a) in parsed if c2 == c and t - dt.timedelta(hours=24) <= t2 <= t]
        assert got[i] == (len(window), sum(window))


def test_new_category_purchases_with_a_hot_client(spark):
    rows = _skewed_rows()
    card_rows = [card(c, 100 if c % 2 else c) for c in range(1, 41)]
    got = {r.id: r.n_prior for r in new_category_purchases(
        ingest.valid_transactions(transactions(spark, rows)), ingest.clean_cards(cards(spark, card_rows))
    ).collect()}
    owner = {c: (100 if c % 2 else c) for c in range(1, 41)}
    history = {}
    for r in rows:
        history.setdefault(owner[r[2]], []).append((r[1], r[0], r[7]))
    expected = {}
    for events in history.values():
        seen = set()
        for k, (_, i, mcc) in enumerate(sorted(events)):
            if mcc not in seen and k >= 10:
                expected[i] = k
            seen.add(mcc)
    assert got == expected


def test_rolling_velocity_window_edges(spark):
    times = [
        "2023-03-01 10:00:00",  # exactly 24 hours before the last two
        "2023-03-01 09:59:59",  # one second too early for them
        "2023-03-01 23:59:59",
        "2023-03-02 00:00:00",
        "2023-03-02 10:00:00",
        "2023-03-02 10:00:00",  # same instant
    ]
    rows = [txn(i, t, 5, f"${i + 1}.00") for i, t in enumerate(times)]
    got = {r.id: (r.n_24h, r.amount_24h) for r in rolling_velocity(ingest.valid_transactions(transactions(spark, rows))).collect()}
    assert got[1] == (1, Decimal("2.00"))
    assert got[0] == (2, Decimal("3.00"))
    assert got[2] == (3, Decimal("6.00"))
    assert got[3] == (4, Decimal("10.00"))
    assert got[4] == got[5] == (5, Decimal("19.00"))
