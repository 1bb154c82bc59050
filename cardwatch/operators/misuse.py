"""Signs that cards are misused: purchases that test a stolen card, and cards that move together."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.operators.graph import connected_components


def _a_day():
    return F.expr("INTERVAL 24 HOURS")


def card_testing_sprees(valid: DataFrame, small: float = 10, large: float = 200, min_tests: int = 2) -> DataFrame:
    """Series of large purchases on a card that follow at least ``min_tests`` small ones within a day.

    Purchases above ``large`` belong to one spree while each lies at most 24
    hours after the one before.  Those of one calendar day always do, so they
    are added up first, and only a card's days are put in order.  Tests are
    purchases below ``small`` in the 24 hours before the spree.
    """
    dated = valid.filter(F.col("ts").isNotNull())
    days = dated.filter(F.col("amount_value") > large).groupBy("card_id", "txn_date").agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.count(F.lit(1)).alias("n"), F.sum("amount_value").alias("amount")
    )
    in_order = Window.partitionBy("card_id").orderBy("txn_date")
    begins = F.coalesce(F.col("first") > F.lag("last").over(in_order) + _a_day(), F.lit(True)).cast("int")
    sprees = days.withColumn("_begins", begins).withColumn("_spree", F.sum("_begins").over(in_order)).groupBy("card_id", "_spree").agg(
        F.min("first").alias("spree_start"),
        F.max("last").alias("spree_end"),
        F.sum("n").alias("n_large"),
        F.sum("amount").cast("decimal(18,2)").alias("large_amount"),
    )
    start = F.to_date("spree_start")
    near = sprees.drop("_spree").withColumn("txn_date", F.explode(F.array(start, F.date_sub(start, 1))))
    tests = dated.filter(F.col("amount_value") < small).select("card_id", "txn_date", "ts")
    return (
        near.join(tests, ["card_id", "txn_date"])
        .filter((F.col("ts") < F.col("spree_start")) & (F.col("ts") + _a_day() >= F.col("spree_start")))
        .groupBy("card_id", "spree_start", "spree_end", "n_large", "large_amount")
        .agg(F.count(F.lit(1)).alias("n_tests"), F.min("ts").alias("first_test_ts"))
        .filter(F.col("n_tests") >= min_tests)
    )


def _seconds(ts):
    """Wall-clock seconds of a time without zone."""
    return F.datediff(ts, F.lit("1970-01-01").cast("date")).cast("long") * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def _side(visits: DataFrame, side: str) -> DataFrame:
    return visits.select("merchant_id", "slot", F.col("card_id").alias(side), F.col("first").alias(f"first_{side}"), F.col("last").alias(f"last_{side}"))


def _meetings(visits: DataFrame, seconds: int) -> DataFrame:
    """Pairs of cards (``a`` < ``b``) and the merchants at which they met."""
    together = _side(visits, "a").join(_side(visits, "b"), ["merchant_id", "slot"]).filter("a < b").select("a", "b", "merchant_id")
    later = _side(visits, "b").withColumn("slot", F.col("slot") - 1)
    across = _side(visits, "a").join(later, ["merchant_id", "slot"]).filter((F.col("a") != F.col("b")) & (F.col("first_b") - F.col("last_a") <= seconds))
    return together.unionByName(across.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "merchant_id")).distinct()


def cards_used_together(valid: DataFrame, store: Callable[[DataFrame], DataFrame], minutes: int = 10, min_merchants: int = 2) -> DataFrame:
    """Groups of cards that appear within ``minutes`` of each other at ``min_merchants`` or more merchants.

    Visits are reduced to one row per card, merchant and slot of that many
    minutes: within a slot cards always meet, between two slots the last and the
    first visit decide.  A linked pair also meets somewhere else than at the
    busiest merchant, so there only pairs found elsewhere are looked up, and its
    customers are never paired with each other.  ``store`` writes a table and returns it read back.
    """
    seconds = minutes * 60
    at = _seconds(F.col("ts"))
    dated = valid.filter(F.col("ts").isNotNull() & F.col("merchant_id").isNotNull()).withColumn("_at", at)
    visits = store(
        dated.groupBy("merchant_id", "card_id", F.floor(F.col("_at") / seconds).alias("slot")).agg(F.min("_at").alias("first"), F.max("_at").alias("last"))
    )
    busiest = visits.groupBy("merchant_id").count().agg(F.max_by("merchant_id", F.struct("count", "merchant_id")).alias("m")).first().m
    elsewhere = store(_meetings(visits.filter(F.col("merchant_id") != busiest), seconds).groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")))

    there = visits.filter(F.col("merchant_id") == busiest).drop("merchant_id")
    missing_one = elsewhere.filter(F.col("n") == min_merchants - 1)
    first = there.select(F.col("card_id").alias("a"), F.explode(F.array(*[F.col("slot") + k for k in (-1, 0, 1)])).alias("slot"), F.col("first").alias("first_a"), F.col("last").alias("last_a"))
    second = there.withColumnRenamed("card_id", "b")
    close = (F.col("first") - F.col("last_a") <= seconds) & (F.col("first_a") - F.col("last") <= seconds)
    met_there = missing_one.join(first, "a").join(second, ["b", "slot"]).filter(close).select("a", "b").distinct()
    links = store(elsewhere.filter(F.col("n") >= min_merchants).select("a", "b").unionByName(met_there))

    roots = connected_components(links, store).select(F.col("node").alias("card_id"), F.col("root").alias("group_id"))
    ends = links.select(F.explode(F.array("a", "b")).alias("card_id")).groupBy("card_id").agg(F.count(F.lit(1)).alias("n_links"))
    placed = store(ends.join(roots, "card_id", "left").withColumn("group_id", F.coalesce("group_id", "card_id")))
    sizes = placed.groupBy("group_id").agg(F.count(F.lit(1)).alias("n_cards"))
    return placed.join(sizes, "group_id").select("card_id", "group_id", "n_cards", "n_links")
