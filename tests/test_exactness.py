"""Queries without reference SQL, checked against brute force on hand-built rows with odd values."""

import random
from decimal import Decimal


from cardwatch.operators import amounts, ingest
from cardwatch.operators.ranking import position_in_group
from tests.rows import transactions, txn


def test_position_in_group_matches_sorting_with_a_hot_group(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        group = 1 if i % 3 else rng.randint(2, 20)  # group 1 holds two thirds of the rows
        rows.append((i, group, rng.randint(0, 30), rng.randint(0, 5)))
    df = spark.createDataFrame(rows, "id long, grp long, day int, minute int")
    got = {r.id: r.position for r in position_in_group(df, "grp", "day", ["day", "minute", "id"]).collect()}
    expected = {}
    for g in {r[1] for r in rows}:
        members = sorted((r for r in rows if r[1] == g), key=lambda r: (r[2], r[3], r[0]))
        expected.update({r[0]: i + 1 for i, r in enumerate(members)})
    assert got == expected


def _valid_amounts(spark, values):
    rows = [txn(i, "2023-01-01 10:00:00", 1, v) for i, v in enumerate(values)]
    return ingest.valid_transactions(transactions(spark, rows))


def test_exact_median_is_an_actual_amount(spark):
    rng = random.Random(3)
    values = [f"${rng.randint(1, 5000) / 100:.2f}" for _ in range(501)] + ["$7.00"] * 40 + [None, "N/A", "$-4.00"]
    valid = _valid_amounts(spark, values)
    cents = sorted(int(round(float(v[1:]) * 100)) for v in values if v and v.startswith("$") and not v.startswith("$-"))
    for p in (0.5, 0.1, 0.9):
        got = amounts.exact_amount_quantile(valid, p).collect()[0].median_amount
        need = -(-len(cents) * int(p * 10) // 10)
        assert got == Decimal(cents[need - 1]) / 100


def test_exact_median_of_nothing_is_null(spark):
    valid = _valid_amounts(spark, ["$-1.00"])
    assert amounts.exact_amount_quantile(valid).collect()[0].median_amount is None


def test_approximate_quantiles_stay_within_rank_error(spark):
    rng = random.Random(5)
    values = [f"${rng.randint(1, 100000) / 100:.2f}" for _ in range(5000)]
    valid = _valid_amounts(spark, values)
    ordered = sorted(Decimal(v[1:]) for v in values)
    n = len(ordered)
    rows = amounts.amount_quantiles(valid).collect()
    assert [r.p for r in rows] == [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]
    assert [r.amount for r in rows] == sorted(r.amount for r in rows)
    for r in rows:
        positions = [i + 1 for i, v in enumerate(ordered) if v == r.amount]
        assert positions and min(abs(pos - r.p * n) for pos in positions) <= 0.01 * n
    median = amounts.amount_median(valid).collect()[0].median_amount
    positions = [i + 1 for i, v in enumerate(ordered) if v == median]
    assert min(abs(pos - 0.5 * n) for pos in positions) <= 0.01 * n
