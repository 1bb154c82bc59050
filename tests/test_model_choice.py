"""Classifiers compete on a period none of them has seen; later transactions stay out."""

from cardwatch.plans import model_choice

COLUMNS = {"labelCol": "label", "featuresCol": "features"}
TABLES = ("transactions_data", "cards_data", "mcc_codes", "fraud_labels")


def _area(rows):
    frauds, others = ([r.fraud_probability for r in rows if r.is_fraud is kind] for kind in (True, False))
    return sum((f > o) + 0.5 * (f == o) for f in frauds for o in others) / (len(frauds) * len(others))


def test_area_counts_ties_half(spark):
    scores = spark.createDataFrame([(0.9, True), (0.5, True), (0.5, False), (0.5, False), (0.1, False), (0.1, True)], "fraud_probability double, is_fraud boolean")
    assert abs(model_choice.area_under_roc(scores) - _area(scores.collect())) < 1e-9
