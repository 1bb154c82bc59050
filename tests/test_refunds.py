"""Refunds and their purchases against a plain search, on made-up rows."""

import datetime
import random
from decimal import Decimal

from cardwatch.operators import refunds


def _plain(purchases, returned):
    left = {p[0]: p[4] for p in purchases}
    found = {}
    for id, card, merchant, ts, amount in sorted((r for r in returned if r[3]), key=lambda r: (r[3], r[0])):
        fit = [(p[3], p[0]) for p in purchases if p[1:3] == (card, merchant) and not p[5] and p[3] and p[3] < ts and left[p[0]] >= -amount]
        found[id] = max(fit)[1] if fit else None
        if fit:
            left[found[id]] += amount
    return {r[0]: found.get(r[0]) for r in returned}


def test_refunds_equal_a_plain_search(spark, monkeypatch):
    rng = random.Random(3)
    monkeypatch.setattr(refunds._OpenPurchases, "BLOCK", 4)

    def moment():
        return None if rng.random() < 0.05 else datetime.datetime(2023, 1, 1) + datetime.timedelta(minutes=rng.randrange(300))

    purchases = [(i, rng.randrange(3), rng.randrange(2), moment(), Decimal(rng.randrange(100, 5000)) / 100, rng.random() < 0.1) for i in range(400)]
    returned = [(1000 + i, rng.randrange(4), rng.randrange(2), moment(), -Decimal(rng.randrange(100, 5000)) / 100) for i in range(150)]
    columns = "id long, card_id long, merchant_id long, ts timestamp_ntz, amount_value decimal(18,2)"
    got = refunds.match_refunds(spark.createDataFrame(purchases, columns + ", has_error boolean"), spark.createDataFrame(returned, columns))
    assert got.columns == ["id", "card_id", "merchant_id", "ts", "refund_amount", "purchase_id"]
    rows = got.collect()
    assert len(rows) == 150 and {r.id: r.purchase_id for r in rows} == _plain(purchases, returned)
    assert all(r.refund_amount > 0 for r in rows)
