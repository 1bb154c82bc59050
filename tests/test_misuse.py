"""Card testing, cards that move together, alert limits and trailing profiles on made-up transactions."""

import datetime as dt
from statistics import median

from cardwatch.plans import reports
from tests.rows import transactions, txn


def _folder(spark, scratch, rows):
    transactions(spark, rows).write.parquet(f"{scratch}/transactions_data.parquet")
    return scratch


def test_sprees_start_within_a_day_of_their_tests(spark, scratch):
    rows = [
        txn(1, "2023-05-01 10:00:00", 1, "$9.99"),  # exactly 24 hours before
        txn(2, "2023-05-02 09:59:59", 1, "$1.00"),
        txn(3, "2023-05-02 10:00:00", 1, "$200.01"),
        txn(4, "2023-05-02 10:00:00", 1, "$2.00"),  # not before the spree
        txn(5, "2023-05-03 10:00:00", 1, "$300.00"),  # exactly 24 hours later: the same spree
        txn(6, "2023-05-04 10:00:01", 1, "$400.00"),  # a new one, without tests
        txn(7, "2023-05-02 09:00:00", 2, "$10.00"),
        txn(8, "2023-05-02 09:30:00", 2, "$1.00"),
        txn(9, "2023-05-02 10:00:00", 2, "$500.00"),
    ]
    (row,) = reports.card_testing_sprees(spark, _folder(spark, scratch, rows)).collect()
    assert (row.card_id, row.n_large, str(row.large_amount), row.n_tests) == (1, 2, "500.01", 2)
    assert (row.spree_start, row.spree_end, row.first_test_ts) == (dt.datetime(2023, 5, 2, 10), dt.datetime(2023, 5, 3, 10), dt.datetime(2023, 5, 1, 10))


def test_cards_that_meet_at_two_merchants_are_linked(spark, scratch):
    visits = [
        (1, 7, "10:00:00"), (2, 7, "10:10:00"), (1, 8, "12:00:00"), (2, 8, "11:50:00"),  # 1 and 2: exactly 10 minutes, twice
        (2, 7, "15:00:00"), (3, 7, "15:01:00"), (2, 9, "16:09:59"), (3, 9, "16:00:00"),  # 2 and 3
        (4, 7, "18:00:00"), (5, 7, "18:00:00"), (4, 7, "19:00:00"), (5, 7, "19:00:00"),  # twice at one merchant only
        (4, 8, "20:00:00"), (5, 8, "20:10:01"),  # a second too late
    ]
    rows = [txn(i, f"2023-05-01 {time}", card, "$5.00", merchant_id=m) for i, (card, m, time) in enumerate(visits, 1)]
    groups = reports.cards_used_together(spark, _folder(spark, scratch, rows)).collect()
    assert sorted(map(tuple, groups)) == [(1, 1, 3, 1), (2, 1, 3, 2), (3, 1, 3, 1)]


def test_alert_limits_keep_to_the_budget(spark, scratch):
    rows = [txn(i, "2023-05-01 10:00:00", i, f"${i}.00") for i in range(1, 6)] + [txn(9, "2023-11-01 10:00:00", 1, "$4.50")]
    limits = {r.measure: r for r in reports.calibrate_alert_limits(spark, _folder(spark, scratch, rows), budget=2).collect()}
    assert len(limits) == 4
    amount = limits["total_amount"]
    assert (str(amount.alert_limit), amount.alerts_per_day, amount.later_alerts_per_day) == ("3.00", 2.0, 1.0)
    assert (str(limits["n_txn"].alert_limit), limits["n_txn"].alerts_per_day) == ("1.00", 0.0)
    none = {r.measure: tuple(r)[1:] for r in reports.calibrate_alert_limits(spark, _folder(spark, f"{scratch}/none", [])).collect()}
    assert set(none.values()) == {(None, None, None)} and len(none) == 4


def test_trailing_profile_is_close_to_the_true_figures(spark, sf0001, scratch):
    from cardwatch.plans import inputs

    found = {r.txn_date: r for r in reports.trailing_month_profile(spark, sf0001, out_dir=scratch).collect()}
    rows = [r for r in inputs.valid(spark, sf0001, "card_id", "merchant_id", "ts", "txn_date", "amount_value").collect() if r.ts]
    assert set(found) == {r.txn_date for r in rows}
    for date in sorted(found)[::20]:
        period = [r for r in rows if date - dt.timedelta(29) <= r.txn_date <= date]
        own, amounts = found[date], sorted(r.amount_value for r in period)
        assert (own.n_txn, own.total_amount) == (len(period), sum(amounts))
        assert abs(own.n_cards / len({r.card_id for r in period}) - 1) < 0.05
        assert abs(own.n_merchants / len({r.merchant_id for r in period}) - 1) < 0.05
        below, upto = sum(a < own.median_amount for a in amounts), sum(a <= own.median_amount for a in amounts)
        assert upto > below and below - 1 - 0.01 * len(period) <= len(period) / 2 <= upto + 1 + 0.01 * len(period), median(amounts)
