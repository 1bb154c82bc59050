"""Daily profiles that add up: figures of any period from one stored row per day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sizes of the sketches: about 1% error for distinct counts, 0.3% of the rows for the place of a quantile.
DISTINCT_BITS, QUANTILE_SIZE = 14, 1000


def daily_profiles(valid: DataFrame) -> DataFrame:
    """One row per day: count, amount, and sketches of its cards, merchants and amounts that can be merged later."""
    return valid.filter(F.col("ts").isNotNull()).groupBy("txn_date").agg(
        F.count(F.lit(1)).alias("n_txn"),
        F.sum("amount_value").alias("total_amount"),
        F.hll_sketch_agg("card_id", DISTINCT_BITS).alias("cards"),
        F.hll_sketch_agg("merchant_id", DISTINCT_BITS).alias("merchants"),
        F.kll_sketch_agg_bigint((F.col("amount_value") * 100).cast("long"), QUANTILE_SIZE).alias("cents"),
    )


def trailing_profile(profiles: DataFrame, days: int = 30) -> DataFrame:
    """For every day with a profile, the figures of the ``days`` days up to it, from the profiles alone."""
    reached = profiles.withColumn("_day", F.explode(F.sequence("txn_date", F.date_add("txn_date", days - 1)))).drop("txn_date")
    periods = reached.join(profiles.select(F.col("txn_date").alias("_day")), "_day").groupBy(F.col("_day").alias("txn_date"))
    return periods.agg(
        F.sum("n_txn").alias("n_txn"),
        F.sum("total_amount").cast("decimal(18,2)").alias("total_amount"),
        F.hll_sketch_estimate(F.hll_union_agg("cards")).alias("n_cards"),
        F.hll_sketch_estimate(F.hll_union_agg("merchants")).alias("n_merchants"),
        (F.kll_sketch_get_quantile_bigint(F.kll_merge_agg_bigint("cents", QUANTILE_SIZE), F.lit(0.5)).cast("decimal(18,0)") / 100).cast("decimal(18,2)").alias("median_amount"),
    )
