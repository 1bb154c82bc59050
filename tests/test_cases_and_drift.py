"""Fraud cases, drift of figures and card versions on small made-up rows."""

import datetime
import random

import numpy as np
import pytest

from cardwatch.operators import caseload, drift
from cardwatch.plans import reports
from cardwatch.plans.card_versions import cards_at, take_in_export
from cardwatch.plans.settings import materialize


def day(n):
    return datetime.date(2023, 1, 1) + datetime.timedelta(days=n)


def test_cases_end_after_a_longer_gap(spark):
    daily = spark.createDataFrame([(1, day(n), 2, 10) for n in (0, 1, 3, 8, 9, 12, 17, 30)] + [(2, day(0), 1, 5), (2, None, 1, 5)], "card_id long, txn_date date, n_txn long, total_amount int")
    alerts = spark.createDataFrame([(1, day(1), ["b"]), (1, day(8), ["a", "b"]), (1, day(17), ["c"]), (2, day(0), ["a"])], "card_id long, txn_date date, detectors array<string>")
    cards = spark.createDataFrame([(1, 7, "Yes")], "card_id long, client_id long, card_on_dark_web string")
    found = sorted(tuple(r) for r in caseload.fraud_cases(daily, alerts, cards).collect())
    assert found == [
        (1, day(1), day(8), 2, ["a", "b"], 6, 30, 7, True),
        (1, day(17), day(17), 1, ["c"], 2, 10, 7, True),
        (2, day(0), day(0), 1, ["a"], 1, 5, None, False),
    ]


def _largest_difference(old, new):
    at = np.union1d(old, new)
    return np.abs(np.searchsorted(np.sort(old), at, "right") / len(old) - np.searchsorted(np.sort(new), at, "right") / len(new)).max()


def test_drift_is_within_its_error(spark):
    rng = random.Random(1)
    months = [None] * 6000 + [day(0)] * 3000 + [day(31)] * 50
    rows = [(m, rng.gauss(0 if m is None else 0.3, 1), float(rng.choice([0, 0, 0, 5]) if m is None else rng.randrange(3)), None if m == day(31) else 1.0) for m in months]
    found = drift.feature_drift(spark.createDataFrame(rows, "month date, smooth double, steps double, gone double"), ["smooth", "steps", "gone"], lambda df: materialize(spark, df, "drift-test"))
    found = {(r.feature, r.month): r for r in found.collect()}
    assert len(found) == 6
    for i, feature in ((1, "smooth"), (2, "steps")):
        for month, n in ((day(0), 3000), (day(31), 50)):
            exact = _largest_difference([r[i] for r in rows if r[0] is None], [r[i] for r in rows if r[0] == month])
            got = found[feature, month]
            assert (got.n_training, got.n_month) == (6000, n) and abs(got.drift - exact) <= 0.005
    assert found["gone", day(0)].drift == 0
    assert (found["gone", day(31)].n_month, found["gone", day(31)].drift) == (0, None)


def test_drift_of_the_classifier_inputs(spark, sf0001):
    rows = reports.feature_drift(spark, sf0001).collect()
    assert {(r.feature, r.month.month) for r in rows} == {(f, m) for f in reports.DRIFT_FEATURES for m in (10, 11, 12)}
    assert all(0 <= r.drift <= 1 for r in rows)


def test_each_export_can_be_read_back_from_the_history(spark, scratch):
    exports = [[(1, "a"), (2, None)], [(1, "a"), (2, None), (3, "x")], [(1, "b"), (3, "x")], [(1, "a"), (2, None)]]
    for n, rows in enumerate(exports):
        export = spark.createDataFrame(rows, "card_id long, card_brand string")
        once = take_in_export(spark, export, day(n), scratch).collect()
        again = take_in_export(spark, export, day(n), scratch)
        assert sorted(once, key=str) == sorted(again.collect(), key=str)
    for n, rows in enumerate(exports):
        assert sorted(map(tuple, cards_at(again, day(n)).collect())) == rows
    assert again.count() == 6
    with pytest.raises(ValueError):
        take_in_export(spark, export, day(1), scratch)
