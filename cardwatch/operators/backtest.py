"""How much known fraud each detector catches, and how often it is right."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.config import RuleLimits
from cardwatch.functions import percent
from cardwatch.operators.rules import broken_rules


def backtest_detection(
    valid: DataFrame, labels: DataFrame, scores: DataFrame, velocity: DataFrame, min_score: int = 30, max_velocity: int = 10, limits: RuleLimits = RuleLimits()
) -> DataFrame:
    """Precision and recall of the daily rules, the risk score and the velocity limit over labelled transactions.

    A rule or score marks all transactions of a card-day.  ``labels`` has
    ``id`` and ``is_fraud``, ``scores`` the scored card-days and ``velocity``
    the 24-hour counts; both cover unlabelled transactions too.  The row
    ``all`` stands for marking every transaction.
    """
    rules = broken_rules(limits)
    marks = rules | {"risk_score": F.col("risk_score") >= min_score}
    days = scores.select(F.col("card_id").alias("_card"), F.col("txn_date").alias("_date"), *[c.alias(n) for n, c in marks.items()])
    known = valid.select("id", "card_id", "txn_date").join(labels, "id")
    marked = known.join(days, (known["card_id"] == days["_card"]) & known["txn_date"].eqNullSafe(days["_date"]), "left").join(
        velocity.select("id", (F.col("n_24h") > max_velocity).alias("velocity")), "id", "left"
    )
    detectors = {n: F.coalesce(F.col(n), F.lit(False)) for n in [*marks, "velocity"]} | {"all": F.lit(True)}
    counts = marked.agg(
        *[F.count_if(c).alias(f"{n}_txn") for n, c in detectors.items()], *[F.count_if(c & F.col("is_fraud")).alias(f"{n}_fraud") for n, c in detectors.items()]
    )
    rows = [F.struct(F.lit(n).alias("detector"), F.col(f"{n}_txn").alias("n_txn"), F.col(f"{n}_fraud").alias("n_fraud"), F.col("all_fraud").alias("_fraud")) for n in detectors]
    return counts.select(F.inline(F.array(*rows))).select(
        "detector",
        "n_txn",
        "n_fraud",
        percent(F.col("n_fraud"), F.col("n_txn")).alias("precision_pct"),
        percent(F.col("n_fraud"), F.col("_fraud")).alias("recall_pct"),
    )
