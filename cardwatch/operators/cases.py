"""Investigation of fraud cases: a client's whole record, places where card data leaked, breaks with a card's habit."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions import half_up_mean_money, percent


def client_history(valid: DataFrame, refunds: DataFrame, flagged: DataFrame, cards: DataFrame, users: DataFrame) -> DataFrame:
    """One row per client over all its cards: spending, refunds, errors, flagged days and compromised cards.

    Transactions are reduced per card and merchant code before they meet the
    card table, so a busy client is a few rows by then.  Clients without cards
    or transactions keep their row with zeros; transactions of unknown cards
    belong to nobody and count nowhere.
    """
    per_code = valid.groupBy("card_id", "mcc").agg(
        F.count(F.lit(1)).alias("n_txn"),
        F.sum("amount_value").alias("total_amount"),
        F.count_if("has_error").alias("n_errors"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    returned = refunds.groupBy("card_id").agg(F.count(F.lit(1)).alias("n_refunds"), F.sum("amount_value").alias("refund_amount"))
    flags = flagged.groupBy("card_id").agg(F.count(F.lit(1)).alias("n_flagged_days"))
    owned = cards.filter(F.col("client_id").isNotNull()).select("card_id", "client_id", "card_on_dark_web")
    per_card = owned.join(returned, "card_id", "left").join(flags, "card_id", "left").groupBy("client_id").agg(
        F.count(F.lit(1)).alias("n_cards"),
        F.count_if(F.col("card_on_dark_web") == "Yes").alias("n_dark_web"),
        *[F.sum(c).alias(c) for c in ("n_refunds", "refund_amount", "n_flagged_days")],
    )
    spending = per_code.join(owned, "card_id").groupBy("client_id").agg(
        *[F.sum(c).alias(c) for c in ("n_txn", "total_amount", "n_errors")],
        F.count_distinct("mcc").alias("n_categories"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )
    clients = users.select(F.col("user_id").alias("client_id"))

    def total(name: str, kind: str = "long"):
        return F.coalesce(F.col(name), F.lit(0)).cast(kind).alias(name)

    return clients.join(per_card, "client_id", "left").join(spending, "client_id", "left").select(
        "client_id",
        total("n_cards"),
        total("n_dark_web"),
        total("n_txn"),
        total("total_amount", "decimal(18,2)"),
        total("n_errors"),
        total("n_categories"),
        "first_ts",
        "last_ts",
        total("n_refunds"),
        total("refund_amount", "decimal(18,2)"),
        total("n_flagged_days"),
    )


def common_purchase_points(valid: DataFrame, cards: DataFrame, min_compromised: int = 2) -> DataFrame:
    """Merchants where at least ``min_compromised`` compromised cards shopped, with how unusual that is.

    ``lift`` compares a merchant's share of compromised cards with the share
    among all active cards.  How often a card bought there does not matter.
    """
    known = cards.select("card_id", (F.coalesce("card_on_dark_web", F.lit("")) == "Yes").alias("_compromised"))
    visits = valid.select("card_id", "merchant_id").distinct().join(known, "card_id")
    overall = visits.groupBy("card_id", "_compromised").count().agg(
        F.count(F.lit(1)).alias("_all_cards"), F.count_if("_compromised").alias("_all_compromised")
    )
    points = visits.groupBy("merchant_id").agg(F.count(F.lit(1)).alias("n_cards"), F.count_if("_compromised").alias("n_compromised"))
    share = (F.col("n_compromised") / F.col("n_cards")) / (F.col("_all_compromised") / F.col("_all_cards"))
    return points.filter(F.col("n_compromised") >= min_compromised).crossJoin(overall).select(
        "merchant_id", "n_cards", "n_compromised", percent(F.col("n_compromised"), F.col("n_cards")).alias("compromised_pct"), share.alias("lift")
    )


def unusual_spending_days(daily: DataFrame, min_days: int = 10, factor: int = 5) -> DataFrame:
    """Card-days that cost more than ``factor`` times the mean of the card's earlier active days, once it has ``min_days`` of them."""
    earlier = Window.partitionBy("card_id").orderBy("txn_date").rowsBetween(Window.unboundedPreceding, -1)
    spent, days = F.col("_spent"), F.col("n_earlier_days")
    return (
        daily.filter(F.col("txn_date").isNotNull())
        .select(
            "card_id",
            "txn_date",
            "total_amount",
            F.count(F.lit(1)).over(earlier).alias("n_earlier_days"),
            F.sum("total_amount").over(earlier).alias("_spent"),
        )
        .filter((days >= min_days) & (F.col("total_amount") * days > spent * factor))
        .select("card_id", "txn_date", "total_amount", "n_earlier_days", half_up_mean_money(spent, days).alias("usual_amount"))
    )
