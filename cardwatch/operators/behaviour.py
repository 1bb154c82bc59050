"""Behavioural indicators of cards and clients: velocity, spread, streaks, merchants, sectors."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions import half_up_mean_money, percent
from cardwatch.operators.ranking import position_in_group

DAY_SECONDS = 86_400


def wall_clock_seconds(ts: Column) -> Column:
    """Seconds since 1970-01-01 00:00 of a ``timestamp_ntz``, without any time zone."""
    return (
        F.unix_date(F.to_date(ts)).cast("long") * DAY_SECONDS
        + F.hour(ts) * 3600
        + F.minute(ts) * 60
        + F.second(ts)
    )


def rolling_velocity(valid: DataFrame, window_seconds: int = DAY_SECONDS, slot_seconds: int = 60) -> DataFrame:
    """Per dated transaction: the card's transactions and exact amount in ``[ts - window, ts]``.

    Both ends are included, and so are other transactions at the same instant.
    Time is cut into slots (one minute by default).  For a transaction in slot
    ``j`` the window covers the whole slots ``j-k+1 .. j-1`` (``k`` slots per
    window), the part of slot ``j`` up to it and the part of slot ``j-k`` from
    ``ts - window`` on:

    * whole slots: a per-(card, slot) aggregate summed by a range window over
      slot numbers, at most one row per card and active minute;
    * the two partial slots: a window per (card, slot) in which every
      transaction also appears once, shifted forward by one window length, as
      context for slot ``j+k``.

    No task ever holds more than one card's single slot of transactions, so a
    card with a huge share of all rows is spread by time.
    """
    if window_seconds % slot_seconds:
        raise ValueError("window_seconds must be a multiple of slot_seconds")
    k = window_seconds // slot_seconds
    secs = wall_clock_seconds(F.col("ts"))
    dated = valid.filter(F.col("ts").isNotNull()).select(
        "id", "card_id", "ts", "amount_value", secs.alias("_secs"), F.floor(secs / slot_seconds).cast("long").alias("_slot")
    )
    per_slot = dated.groupBy("card_id", "_slot").agg(
        F.count(F.lit(1)).alias("_slot_n"), F.sum("amount_value").alias("_slot_amount")
    )
    whole = Window.partitionBy("card_id").orderBy("_slot").rangeBetween(-(k - 1), -1)
    whole_slots = per_slot.select(
        "card_id",
        "_slot",
        F.coalesce(F.sum("_slot_n").over(whole), F.lit(0)).alias("_whole_n"),
        F.coalesce(F.sum("_slot_amount").over(whole), F.lit(0)).alias("_whole_amount"),
    )
    own = dated.withColumn("_own", F.lit(1))
    context = dated.select(
        "id",
        "card_id",
        "ts",
        "amount_value",
        (F.col("_secs") + window_seconds).alias("_secs"),
        (F.col("_slot") + k).alias("_slot"),
        F.lit(0).alias("_own"),
    )
    # Context rows at or after the current time = all context rows of the slot,
    # minus those up to it, plus those at exactly its time.  These frames are
    # all computed in one pass; a frame running to the end of the slot would
    # be re-aggregated for every row.
    slot = Window.partitionBy("card_id", "_slot")
    slot_order = slot.orderBy("_secs")
    up_to_now = slot_order.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    same_time = slot_order.rangeBetween(Window.currentRow, Window.currentRow)
    own_amount = F.when(F.col("_own") == 1, F.col("amount_value")).otherwise(F.lit(0))
    context_n = 1 - F.col("_own")
    context_amount = F.when(F.col("_own") == 0, F.col("amount_value")).otherwise(F.lit(0))

    def from_now(col):
        return F.sum(col).over(slot) - F.sum(col).over(up_to_now) + F.sum(col).over(same_time)

    partial = (
        own.unionByName(context)
        .select(
            "id",
            "card_id",
            "ts",
            "_slot",
            "_own",
            F.sum("_own").over(up_to_now).alias("_now_n"),
            F.sum(own_amount).over(up_to_now).alias("_now_amount"),
            from_now(context_n).alias("_start_n"),
            from_now(context_amount).alias("_start_amount"),
        )
        .filter(F.col("_own") == 1)
    )
    return partial.join(whole_slots, ["card_id", "_slot"], "inner").select(
        "id",
        "card_id",
        "ts",
        (F.col("_now_n") + F.col("_start_n") + F.col("_whole_n")).cast("long").alias("n_24h"),
        (F.col("_now_amount") + F.col("_start_amount") + F.col("_whole_amount")).cast("decimal(18,2)").alias("amount_24h"),
    )


def velocity_alerts(valid: DataFrame, max_velocity: int = 10) -> DataFrame:
    """Transactions whose card made more than ``max_velocity`` transactions in the 24 hours up to them."""
    return rolling_velocity(valid).filter(F.col("n_24h") > max_velocity).select(
        "id", "card_id", "ts", F.col("n_24h").alias("velocity")
    )


def velocity_alert_summary(valid: DataFrame, max_velocity: int = 10) -> DataFrame:
    """Per card with any :func:`velocity_alerts`: how many there were, and the times of the first and the last."""
    return (
        velocity_alerts(valid, max_velocity)
        .groupBy("card_id")
        .agg(F.count(F.lit(1)).alias("n_alerts"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    )


def amount_variability(valid: DataFrame) -> DataFrame:
    """Per card: transactions, rounded mean amount and sample standard deviation (NULL for one row)."""
    return valid.groupBy("card_id").agg(
        F.count(F.lit(1)).alias("n_txn"),
        half_up_mean_money(F.sum("amount_value"), F.count(F.lit(1))).alias("mean_amount"),
        F.stddev_samp(F.col("amount_value").cast("double")).alias("stddev_amount"),
    )


def activity_streaks(valid: DataFrame) -> DataFrame:
    """Per card: active days and the longest run of consecutive active days (earliest on a tie).

    Gaps and islands over the card's distinct dates: a date minus its rank is
    constant along a run.  The window only sees one row per card and day.
    """
    days = valid.filter(F.col("txn_date").isNotNull()).select("card_id", "txn_date").distinct()
    by_date = Window.partitionBy("card_id").orderBy("txn_date")
    runs = (
        days.withColumn("_run", F.date_sub(F.col("txn_date"), F.row_number().over(by_date)))
        .groupBy("card_id", "_run")
        .agg(
            F.count(F.lit(1)).alias("_len"),
            F.min("txn_date").alias("_start"),
            F.max("txn_date").alias("_end"),
        )
    )
    best = F.min_by(F.struct("_len", "_start", "_end"), F.struct(-F.col("_len"), F.col("_start")))
    return runs.groupBy("card_id").agg(F.sum("_len").alias("n_active_days"), best.alias("_best")).select(
        "card_id",
        F.col("n_active_days").cast("long"),
        F.col("_best._len").cast("long").alias("longest_streak"),
        F.col("_best._start").alias("streak_start"),
        F.col("_best._end").alias("streak_end"),
    )


def merchant_risk(valid: DataFrame, flagged: DataFrame) -> DataFrame:
    """Per merchant: error share and share of transactions made on flagged card-days.

    Transactions are first reduced per (merchant, card, day); only those rows
    meet the flagged card-days in a join on (card, day), NULL day matching the
    card's NULL-day row.
    """
    slices = valid.groupBy("merchant_id", "card_id", "txn_date").agg(
        F.count(F.lit(1)).alias("n_txn"), F.count_if(F.col("has_error")).alias("n_errors")
    )
    days = flagged.select(F.col("card_id").alias("_card"), F.col("txn_date").alias("_date")).distinct()
    on_flagged = slices.join(
        days, (slices["card_id"] == days["_card"]) & slices["txn_date"].eqNullSafe(days["_date"]), "left"
    )
    per_merchant = on_flagged.groupBy("merchant_id").agg(
        F.sum("n_txn").alias("n_txn"),
        F.sum("n_errors").alias("n_errors"),
        F.sum(F.when(F.col("_card").isNotNull(), F.col("n_txn")).otherwise(0)).alias("n_on_flagged"),
    )
    return per_merchant.select(
        "merchant_id",
        "n_txn",
        "n_errors",
        percent(F.col("n_errors"), F.col("n_txn")).alias("error_pct"),
        F.col("n_on_flagged").cast("long"),
        percent(F.col("n_on_flagged"), F.col("n_txn")).alias("flagged_pct"),
    )


def merchant_score(valid: DataFrame) -> DataFrame:
    """Per card: mean over its transactions of their merchant's unrounded error %, rounded half up."""
    merchants = valid.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("_m_txn"), F.count_if(F.col("has_error")).alias("_m_err")
    )
    uses = valid.groupBy("card_id", "merchant_id").agg(F.count(F.lit(1)).alias("_uses"))
    weighted = uses.join(merchants, "merchant_id", "inner").groupBy("card_id").agg(
        F.sum(F.col("_uses") * 100.0 * F.col("_m_err") / F.col("_m_txn")).alias("_sum"),
        F.sum("_uses").alias("_n"),
    )
    return weighted.select("card_id", F.round(F.col("_sum") / F.col("_n"), 2).alias("merchant_score"))


def card_features(valid: DataFrame, night_hours: tuple[int, int] = (2, 6)) -> DataFrame:
    """One row per card with the seven behavioural indicators.

    ``max_24h_txn`` (largest trailing-24-hour count), ``n_cities``,
    ``error_pct``, ``stddev_amount``, ``night_pct`` (share between 02:00 and
    06:00), ``longest_streak`` and ``merchant_score``.  Each indicator is its
    own aggregate keyed by card; they are joined on the card id.
    """
    start, end = night_hours
    base = valid.groupBy("card_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_distinct("merchant_city").alias("n_cities"),
        F.count_if(F.col("has_error")).alias("_err"),
        F.stddev_samp(F.col("amount_value").cast("double")).alias("stddev_amount"),
        F.count_if((F.col("hour") >= start) & (F.col("hour") < end)).alias("_night"),
    )
    velocity = rolling_velocity(valid).groupBy("card_id").agg(F.max("n_24h").alias("max_24h_txn"))
    streaks = activity_streaks(valid).select("card_id", "longest_streak")
    return (
        base.join(velocity, "card_id", "left")
        .join(streaks, "card_id", "left")
        .join(merchant_score(valid), "card_id", "left")
        .select(
            "card_id",
            "max_24h_txn",
            "n_cities",
            percent(F.col("_err"), F.col("_n")).alias("error_pct"),
            "stddev_amount",
            percent(F.col("_night"), F.col("_n")).alias("night_pct"),
            "longest_streak",
            "merchant_score",
        )
    )


@dataclass(frozen=True)
class TierLimits:
    """An indicator fires when the card's value is strictly above its limit.

    By default about one active card in five exceeds each limit.
    """

    max_24h_txn: int = 5
    n_cities: int = 45
    error_pct: float = 3.5
    stddev_amount: float = 120.0
    night_pct: float = 3.0
    longest_streak: int = 5
    merchant_score: float = 2.7


def risk_tiers(features: DataFrame, limits: TierLimits = TierLimits()) -> DataFrame:
    """Green (0-3 indicators firing), orange (4-6, alert) or red (7, block) per card.

    One point per indicator of :func:`card_features` above its limit; a NULL
    indicator does not fire.
    """
    names = list(TierLimits.__dataclass_fields__)
    fired = {n: F.coalesce(F.col(n) > F.lit(getattr(limits, n)), F.lit(False)) for n in names}
    points = sum((f.cast("int") for f in fired.values()), F.lit(0))
    tier = F.when(F.col("n_indicators") <= 3, "green").when(F.col("n_indicators") <= 6, "orange").otherwise("red")
    return (
        features.select("card_id", *[fired[n].alias(f"{n}_fires") for n in names], points.alias("n_indicators"))
        .withColumn("tier", tier)
        .withColumn("action", F.when(F.col("tier") == "red", "block").when(F.col("tier") == "orange", "alert").otherwise("none"))
    )


# Merchant codes of easily resold goods: consumer electronics, jewellery and watches, fuel stations.
RISKY_CODES = (5735, 5946, 5543)


def risky_sector_exposure(valid: DataFrame, codes: tuple[int, ...] = RISKY_CODES) -> DataFrame:
    """Per card with at least one purchase in ``codes``: totals, risky count, risky amount and share."""
    risky = F.col("mcc").isin(list(codes)) & F.col("mcc").isNotNull()
    agg = valid.groupBy("card_id").agg(
        F.count(F.lit(1)).alias("n_txn"),
        F.sum("amount_value").cast("decimal(18,2)").alias("total_amount"),
        F.count_if(risky).alias("n_risky"),
        F.coalesce(F.sum(F.when(risky, F.col("amount_value"))), F.lit(0)).cast("decimal(18,2)").alias("risky_amount"),
    )
    return agg.filter(F.col("n_risky") >= 1).withColumn("risky_pct", percent(F.col("n_risky"), F.col("n_txn")))


def new_category_purchases(valid: DataFrame, cards: DataFrame, min_history: int = 10) -> DataFrame:
    """A client's first purchase in a merchant code, once it has ``min_history`` earlier purchases.

    Per client, transactions of all its cards are ordered by time, then id.
    The first transaction per (client, code) is an aggregate; its number of
    earlier transactions is its position in the client's order, numbered
    within (client, minute) slices plus the counts of earlier slices, so no
    task holds more than one client's single minute.
    """
    owners = cards.filter(F.col("client_id").isNotNull()).select("card_id", "client_id")
    minute = F.floor(wall_clock_seconds(F.col("ts")) / 60).cast("long")
    base = (
        valid.filter(F.col("ts").isNotNull() & F.col("mcc").isNotNull())
        .select("id", "card_id", "ts", "mcc", minute.alias("_minute"))
        .join(owners, "card_id", "inner")
    )
    firsts = base.groupBy("client_id", "mcc").agg(F.min(F.struct("ts", "id", "_minute")).alias("_first")).select(
        "client_id", "_first.id", "_first._minute"
    )
    positioned = position_in_group(base, "client_id", "_minute", ["ts", "id"], firsts.select("client_id", "_minute"))
    return (
        positioned.join(firsts.select("id"), "id", "left_semi")
        .withColumn("n_prior", (F.col("position") - 1).cast("long"))
        .filter(F.col("n_prior") >= min_history)
        .select("id", "client_id", "card_id", "ts", "mcc", "n_prior")
    )

