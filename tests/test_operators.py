"""Boundary behaviour of the operators on hand-built rows."""

from decimal import Decimal

from pyspark.sql import functions as F

from cardwatch.operators import amounts, indicators, ingest, timing
from tests.rows import card, cards, mcc, transactions, txn, user, users


def _valid(spark, rows):
    return ingest.valid_transactions(transactions(spark, rows))


def test_valid_transactions_filter_and_copies(spark):
    rows = [
        txn(1, "2023-01-01 10:00:00", 7, "$-3.00"),
        txn(2, "2023-01-01 10:00:00", 7, "$0.00"),
        txn(3, "2023-01-01 10:00:00", 7, "$0.01"),
        txn(4, "2023-01-01 10:00:00", 7, None),
        txn(5, "not a date", 7, "$5.00"),
        txn(5, "not a date", 7, "$5.00"),
    ]
    valid = _valid(spark, rows).orderBy("id").collect()
    assert [r.id for r in valid] == [3, 5]
    assert valid[1].ts is None and valid[1].hour is None and valid[1].weekday is None
    rejected = ingest.rejected_transactions(transactions(spark, rows))
    assert sorted(r.id for r in rejected.collect()) == [1, 2, 4]


def test_time_fields_are_wall_clock(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = _valid(spark, [txn(1, "2023-03-12 02:30:00", 7, "$1.00")]).collect()[0]
    finally:
        spark.conf.unset("spark.sql.session.timeZone")
    assert (row.hour, row.weekday, row.month, row.day_of_month) == (2, "Sunday", 3, 12)


def test_amount_bands_edges(spark):
    amounts_ = ["$9.99", "$10.00", "$50.00", "$50.01", "$200.00", "$200.01"]
    valid = _valid(spark, [txn(i, "2023-01-01 10:00:00", 1, a) for i, a in enumerate(amounts_)])
    got = [(r.band, r.label, r.n_txn) for r in amounts.amount_bands(valid).collect()]
    assert got == [(1, "(0,10)", 1), (2, "[10,50]", 2), (3, "(50,200]", 2), (4, "(200,inf)", 1)]


def test_high_amount_share_exactly_ten_percent_is_frequent(spark):
    rows = [txn(i, "2023-01-01 10:00:00", 1, "$300.00" if i == 0 else "$5.00") for i in range(10)]
    r = amounts.high_amount_share(_valid(spark, rows)).collect()[0]
    assert (r.n_high, r.n_valid, r.pct_high, r.verdict) == (1, 10, 10.0, "frequent")
    empty = amounts.high_amount_share(_valid(spark, rows[:0] or [txn(1, None, 1, "$-1")])).collect()[0]
    assert (empty.n_high, empty.n_valid, empty.pct_high, empty.verdict) == (0, 0, None, None)


def test_night_share_boundaries(spark):
    times = ["00:00:00", "05:59:59", "06:00:00"] + ["12:00:00"] * 17
    rows = [txn(i, f"2023-01-01 {t}", 1, "$1.00") for i, t in enumerate(times)]
    r = timing.night_share(_valid(spark, rows)).collect()[0]
    assert (r.n_night, r.n_valid, r.pct_night, r.alert) == (2, 20, 10.0, True)
    rows = [txn(i, "2023-01-01 01:00:00" if i == 0 else "2023-01-01 12:00:00", 1, "$1.00") for i in range(20)]
    r = timing.night_share(_valid(spark, rows)).collect()[0]
    assert (r.pct_night, r.alert) == (5.0, False)


def test_card_figures_from_card_days_shuffle_the_transactions_for_cities_only(spark):
    rows = [txn(1, "2023-05-21 10:00:00", 1, "$5.00", "A"), txn(2, "2023-05-22 10:00:00", 1, "$6.10", "A"), txn(3, None, 1, "$7.00", "B"), txn(4, None, 2, "$1.00", None)]
    valid = _valid(spark, rows).withColumn("card_id", F.when(F.col("id") < 4, F.col("card_id")))
    by_card = indicators.card_indicators(valid, indicators.daily_card_indicators(valid).localCheckpoint())
    expected = indicators.card_indicators(valid)
    assert by_card.dtypes == expected.dtypes
    assert sorted(map(str, by_card.collect())) == sorted(map(str, expected.collect()))
    # A second distinct count would shuffle every transaction once more.
    assert "Expand" not in by_card._jdf.queryExecution().executedPlan().toString()
