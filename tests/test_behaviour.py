"""Behavioural reports on hand-built rows, with values worked out by hand."""

import datetime as dt

from cardwatch.operators import behaviour, indicators, ingest
from cardwatch.plans import reports
from tests.rows import transactions, txn


def _valid(spark, rows):
    return ingest.valid_transactions(transactions(spark, rows))


def test_cards_land_in_every_tier(spark):
    names = list(behaviour.TierLimits.__dataclass_fields__)
    limits = behaviour.TierLimits()
    over = [float(getattr(limits, n)) + 1 for n in names]
    at = [float(getattr(limits, n)) for n in names]
    rows = [(1, *at), (2, *over[:3], *at[3:]), (3, *over[:4], *at[4:]), (4, *over), (5, *[None] * 7)]
    features = spark.createDataFrame(rows, "card_id long, " + ", ".join(f"{n} double" for n in names))
    got = {r.card_id: (r.n_indicators, r.tier, r.action) for r in behaviour.risk_tiers(features).collect()}
    assert got == {1: (0, "green", "none"), 2: (3, "green", "none"), 3: (4, "orange", "alert"), 4: (7, "red", "block"), 5: (0, "green", "none")}


def test_default_limits_separate_cards(spark, sf001):
    tiers = {r.tier for r in reports.risk_tiers(spark, sf001).select("tier").distinct().collect()}
    assert {"green", "orange"} <= tiers


def test_velocity_summary(spark):
    rows = [txn(i, f"2023-03-01 10:00:{i:02}", 1, "$1.00") for i in range(13)] + [txn(50, None, 1, "$1.00"), txn(51, "2023-03-01 10:00:00", 2, "$1.00")]
    got = behaviour.velocity_alert_summary(_valid(spark, rows)).collect()
    assert [(r.card_id, r.n_alerts, r.first_ts, r.last_ts) for r in got] == [(1, 3, dt.datetime(2023, 3, 1, 10, 0, 10), dt.datetime(2023, 3, 1, 10, 0, 12))]


def test_city_spread(spark):
    rows = [txn(i, "2023-03-01 10:00:00", 1, "$1.00", city=c) for i, c in enumerate(["ONLINE", "ONLINE", "Online", "A", "A", None])] + [txn(9, "bad", 1, "$1.00", city=None)]
    got = {r.txn_date: tuple(r)[2:] for r in indicators.merchant_city_spread(_valid(spark, rows)).collect()}
    assert got == {dt.date(2023, 3, 1): (2, 3, 1, 2), None: (0, 0, 0, 0)}


def test_features_ignore_the_time_from_the_cutoff_on(spark, scratch):
    early = [txn(1, "2023-09-30 23:59:59", 1, "$5.00"), txn(2, "2023-09-30 03:00:00", 1, "$7.00", errors="Bad PIN", city="B")]
    late = [txn(3, "2023-10-01 00:00:00", 1, "$900.00", errors="Bad PIN"), txn(4, None, 1, "$5.00"), txn(5, "2023-12-01 00:00:00", 2, "$5.00")]
    for name, rows in (("a", early), ("b", early + late)):
        transactions(spark, rows).write.parquet(f"{scratch}/{name}/transactions_data.parquet")
    a, b = (reports.card_features_before(spark, f"{scratch}/{n}").collect() for n in "ab")
    assert a == b and [(r.card_id, r.max_24h_txn, r.n_cities, r.error_pct, r.night_pct, r.longest_streak, r.merchant_score) for r in a] == [(1, 2, 2, 50.0, 50.0, 1, 50.0)]


def test_a_time_with_a_line_feed_is_no_time(spark):
    assert _valid(spark, [txn(1, "2023-05-01 10:11:12\n", 1, "$1.00")]).first().ts is None


def test_city_spread_does_not_multiply_the_transactions(spark):
    spread = indicators.merchant_city_spread(_valid(spark, [txn(1, "2023-05-01 10:00:00", 1, "$5.00")]))
    # Spark plans several distinct counts at once with a copy of every row for each.
    assert "Expand" not in spread._jdf.queryExecution().executedPlan().toString()
