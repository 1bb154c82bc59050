"""Behavioural indicators per card-day and per card."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.config import NIGHT_HOURS
from cardwatch.functions import percent

DAILY_COLUMNS = [
    "card_id",
    "txn_date",
    "n_txn",
    "total_amount",
    "n_cities",
    "n_errors",
    "error_pct",
    "n_night",
]


def is_night(hour_col, night_hours=NIGHT_HOURS):
    start, end = night_hours
    return (hour_col >= start) & (hour_col < end)


def daily_card_indicators(valid: DataFrame, night_hours: tuple[int, int] = NIGHT_HOURS) -> DataFrame:
    """One row per (card_id, txn_date): count, exact total, distinct cities, errors, error %, night count.

    Transactions without a time form the card's NULL-date row.  Everything is
    one aggregate over one shuffle keyed by card-day, with partial aggregation
    before the shuffle, so a busy card costs little more than a quiet one.
    """
    daily = valid.groupBy("card_id", "txn_date").agg(
        F.count(F.lit(1)).alias("n_txn"),
        F.sum("amount_value").cast("decimal(18,2)").alias("total_amount"),
        F.count_distinct("merchant_city").alias("n_cities"),
        F.count_if(F.col("has_error")).alias("n_errors"),
        F.count_if(is_night(F.col("hour"), night_hours)).alias("n_night"),
    )
    return _with_error_share(daily)


def _with_error_share(daily: DataFrame) -> DataFrame:
    return daily.withColumn("error_pct", percent(F.col("n_errors"), F.col("n_txn"))).select(*DAILY_COLUMNS)


_SUMS = {"n_txn": "long", "total_amount": "decimal(28,2)", "n_errors": "long", "n_night": "long"}


def card_day_sums(valid: DataFrame, night_hours: tuple[int, int] = NIGHT_HOURS) -> DataFrame:
    """What transactions add to each card, day and city.

    The sums of separate sets of transactions can be added up
    (:func:`add_card_day_sums`), so that daily figures grow without reading
    earlier transactions again; the city is kept because distinct cities cannot
    be added.
    """
    return valid.groupBy("card_id", "txn_date", "merchant_city").agg(
        F.count(F.lit(1)).alias("n_txn"),
        F.sum("amount_value").cast("decimal(28,2)").alias("total_amount"),
        F.count_if(F.col("has_error")).alias("n_errors"),
        F.count_if(is_night(F.col("hour"), night_hours)).alias("n_night"),
    )


def add_card_day_sums(sums: DataFrame) -> DataFrame:
    """One row per card, day and city from any number of them."""
    return sums.groupBy("card_id", "txn_date", "merchant_city").agg(*[F.sum(c).cast(kind).alias(c) for c, kind in _SUMS.items()])


def card_days_from_sums(sums: DataFrame) -> DataFrame:
    """The table of :func:`daily_card_indicators` from the sums of all its transactions."""
    daily = add_card_day_sums(sums).groupBy("card_id", "txn_date").agg(
        *[F.sum(c).alias(c) for c in _SUMS], F.count("merchant_city").alias("n_cities")
    )
    return _with_error_share(daily.withColumn("total_amount", F.col("total_amount").cast("decimal(18,2)")))


def card_indicators(valid: DataFrame, daily: DataFrame | None = None) -> DataFrame:
    """One row per card over its whole history: count, exact total, distinct cities, active days.

    Distinct cities are counted over all the card's rows; they cannot be summed
    from the daily counts.  All else can, so with ``daily``, the table of
    :func:`daily_card_indicators` of the same transactions, only the cities are
    shuffled again.
    """
    n_cities = F.count_distinct("merchant_city").alias("n_cities")
    if daily is None:
        return valid.groupBy("card_id").agg(
            F.count(F.lit(1)).alias("n_txn"),
            F.sum("amount_value").cast("decimal(18,2)").alias("total_amount"),
            n_cities,
            F.count_distinct("txn_date").alias("n_active_days"),
        )
    days = daily.groupBy("card_id").agg(
        F.sum("n_txn").alias("n_txn"),
        F.sum("total_amount").cast("decimal(18,2)").alias("total_amount"),
        F.count("txn_date").alias("n_active_days"),
    )
    cities = valid.groupBy(F.col("card_id").alias("_card")).agg(n_cities)
    return days.join(cities, F.col("card_id").eqNullSafe(F.col("_card"))).select("card_id", "n_txn", "total_amount", "n_cities", "n_active_days")


def merchant_city_spread(valid: DataFrame) -> DataFrame:
    """Per card-day, transactions and distinct cities, online and physical apart.

    Many physical cities in a day point to a shared or copied card, many
    online purchases do not.  A transaction without a city is neither.  Counting
    per city first keeps one row per card, day and city in memory, where two
    distinct counts at once would triple the transactions.
    """
    online, physical = F.col("merchant_city") == "ONLINE", F.col("merchant_city") != "ONLINE"
    cities = valid.groupBy("card_id", "txn_date", "merchant_city").agg(F.count(F.lit(1)).alias("n"))
    return cities.groupBy("card_id", "txn_date").agg(
        F.sum(F.when(online, F.col("n")).otherwise(0)).alias("n_online_txn"),
        F.sum(F.when(physical, F.col("n")).otherwise(0)).alias("n_physical_txn"),
        F.count_if(online).alias("n_online_cities"),
        F.count_if(physical).alias("n_physical_cities"),
    )
