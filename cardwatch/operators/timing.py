"""When valid transactions happen: hours, weekdays, nights and days."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.config import NIGHT_HOURS
from cardwatch.functions import percent
from cardwatch.operators.indicators import is_night

WEEKDAY_ORDER = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def hourly_volume(valid: DataFrame) -> DataFrame:
    """Transactions per wall-clock hour; undated transactions form the NULL hour."""
    return valid.groupBy("hour").agg(F.count(F.lit(1)).alias("n_txn")).orderBy(F.col("hour").asc_nulls_last())


def weekday_volume(valid: DataFrame) -> DataFrame:
    """Transactions per weekday name, busiest first; undated transactions form the NULL weekday."""
    return (
        valid.groupBy("weekday")
        .agg(F.count(F.lit(1)).alias("n_txn"))
        .orderBy(F.col("n_txn").desc(), F.col("weekday").asc_nulls_last())
    )


def peak_hour(valid: DataFrame) -> DataFrame:
    """The busiest hour and its count; the smallest hour wins a tie.  No row without dated rows."""
    counts = valid.filter(F.col("hour").isNotNull()).groupBy("hour").agg(F.count(F.lit(1)).alias("n_txn"))
    return counts.orderBy(F.col("n_txn").desc(), F.col("hour").asc()).limit(1)


def night_share(
    valid: DataFrame, night_hours: tuple[int, int] = NIGHT_HOURS, alert_above_pct: float = 5
) -> DataFrame:
    """Count and share of night transactions; undated rows stay in the denominator.

    ``alert`` compares the unrounded share with the limit exactly, in integers.
    """
    agg = valid.agg(
        F.count_if(is_night(F.col("hour"), night_hours)).alias("n_night"),
        F.count(F.lit(1)).alias("n_valid"),
    )
    alert = F.col("n_night") * 100 > F.col("n_valid") * F.lit(alert_above_pct)
    return agg.select(
        "n_night",
        "n_valid",
        percent(F.col("n_night"), F.col("n_valid")).alias("pct_night"),
        F.when(F.col("n_valid") > 0, alert).alias("alert"),
    )


def daily_volume(valid: DataFrame) -> DataFrame:
    """Per calendar day: transactions, exact total, active cards and errors, in date order."""
    return (
        valid.groupBy("txn_date")
        .agg(
            F.count(F.lit(1)).alias("n_txn"),
            F.sum("amount_value").cast("decimal(18,2)").alias("total_amount"),
            F.count_distinct("card_id").alias("n_cards"),
            F.count_if(F.col("has_error")).alias("n_errors"),
        )
        .orderBy(F.col("txn_date").asc_nulls_last())
    )
