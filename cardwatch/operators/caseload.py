"""Fraud cases: the alerts of all detectors, gathered per card and period."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.operators.rules import broken_rules


def alert_days(scored: DataFrame, velocity: DataFrame, unusual: DataFrame, min_score: int = 30, max_velocity: int = 10) -> DataFrame:
    """``card_id``, ``txn_date`` and ``detectors``, the distinct names of the detectors that fired on that day.

    ``scored`` holds the card-days with their risk score, ``velocity`` the
    trailing 24-hour counts and ``unusual`` the days that break with a card's
    habit.  Days without a date raise no alert.
    """
    fired = {name: hit for name, hit in broken_rules().items() if name != "any"} | {"risk_score": F.col("risk_score") >= min_score}
    by_day = scored.select("card_id", "txn_date", F.array_compact(F.array(*[F.when(hit, F.lit(name)) for name, hit in fired.items()])).alias("_fired"))
    fast = velocity.filter(F.col("n_24h") > max_velocity).select("card_id", F.to_date("ts").alias("txn_date")).distinct()
    alerts = by_day.filter(F.size("_fired") > 0)
    for days, name in ((fast, "velocity"), (unusual, "unusual_spending")):
        alerts = alerts.unionByName(days.select("card_id", "txn_date", F.array(F.lit(name)).alias("_fired")))
    alerts = alerts.filter(F.col("txn_date").isNotNull())
    return alerts.groupBy("card_id", "txn_date").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("_fired")))).alias("detectors"))


def fraud_cases(daily: DataFrame, alerts: DataFrame, cards: DataFrame, max_gap: int = 7) -> DataFrame:
    """One row per case: a card's alert days, each at most ``max_gap`` days after the one before.

    ``n_txn`` and ``total_amount`` cover every day from the first alert to the
    last.  All of a card's days are numbered in one pass, so no case is joined
    with the days again; a card has at most one row per calendar day there.
    Cards missing from ``cards`` have no client and count as not compromised.
    """
    days = daily.filter(F.col("txn_date").isNotNull()).select("card_id", "txn_date", "n_txn", "total_amount")
    days = days.join(alerts, ["card_id", "txn_date"], "left").withColumn("_alert", F.when(F.col("detectors").isNotNull(), F.col("txn_date")))
    forwards = Window.partitionBy("card_id").orderBy("txn_date")
    backwards = Window.partitionBy("card_id").orderBy(F.desc("txn_date"))
    before = F.last("_alert", ignorenulls=True).over(forwards.rowsBetween(Window.unboundedPreceding, -1))
    after = F.last("_alert", ignorenulls=True).over(backwards.rowsBetween(Window.unboundedPreceding, -1))
    placed = days.withColumn("_before", before).withColumn("_after", after)
    opens = F.col("_alert").isNotNull() & (F.col("_before").isNull() | (F.datediff("_alert", "_before") > max_gap))
    placed = placed.withColumn("_case", F.sum(opens.cast("int")).over(forwards.rowsBetween(Window.unboundedPreceding, 0)))
    inside = F.col("_alert").isNotNull() | (F.datediff("_after", "_before") <= max_gap)
    cases = placed.filter(inside).groupBy("card_id", "_case").agg(
        F.min("txn_date").alias("first_day"),
        F.max("txn_date").alias("last_day"),
        F.count("_alert").alias("n_alert_days"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("detectors")))).alias("detectors"),
        F.sum("n_txn").alias("n_txn"),
        F.sum("total_amount").cast("decimal(18,2)").alias("total_amount"),
    )
    owners = cards.select("card_id", "client_id", F.col("card_on_dark_web").alias("_dark"))
    compromised = F.coalesce(F.col("_dark") == "Yes", F.lit(False)).alias("compromised")
    return cases.join(owners, "card_id", "left").drop("_case").select("*", compromised).drop("_dark")
