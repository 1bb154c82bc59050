"""Amount statistics of valid transactions."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.functions import half_up_mean_money, percent
from cardwatch.plans.settings import checkpoint_dir

MONEY = "decimal(18,2)"


def amount_stats(valid: DataFrame) -> DataFrame:
    """Count, mean (rounded half up), minimum and maximum amount in one aggregate."""
    agg = valid.agg(
        F.count(F.lit(1)).alias("n_valid"),
        F.sum("amount_value").alias("_total"),
        F.min("amount_value").alias("min_amount"),
        F.max("amount_value").alias("max_amount"),
    )
    return agg.select(
        "n_valid",
        half_up_mean_money(F.col("_total"), F.col("n_valid")).alias("mean_amount"),
        F.col("min_amount").cast(MONEY),
        F.col("max_amount").cast(MONEY),
    )


def _accuracy(relative_error: float) -> int:
    return max(1, math.ceil(1.0 / relative_error))


def amount_median(valid: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """An actual amount whose rank is within ``relative_error * n`` of the middle.

    ``percentile_approx`` merges per-partition quantile summaries, so memory
    stays bounded whatever the number of rows.  NULL without valid rows.
    """
    median = F.percentile_approx("amount_value", 0.5, _accuracy(relative_error))
    return valid.agg(median.cast(MONEY).alias("median_amount"))


DECILES = tuple(round(0.1 * i, 1) for i in range(1, 10))


def amount_quantiles(
    valid: DataFrame, probabilities: Sequence[float] = DECILES, relative_error: float = 0.01
) -> DataFrame:
    """One row per probability with an actual amount within the rank error; amounts never decrease."""
    probs = [float(p) for p in probabilities]
    approx = F.percentile_approx("amount_value", probs, _accuracy(relative_error))
    row = valid.agg(approx.alias("amounts"))
    ps = F.array(*[F.lit(p) for p in probs])
    return row.select(F.explode(F.arrays_zip(ps.alias("p"), F.col("amounts").alias("amount"))).alias("z")).select(
        F.col("z.p").alias("p"), F.col("z.amount").cast(MONEY).alias("amount")
    )


BAND_LABELS = ("(0,10)", "[10,50]", "(50,200]", "(200,inf)")


def amount_bands(valid: DataFrame, edges: tuple = (10, 50, 200)) -> DataFrame:
    """Valid transactions per amount band: below 10, 10 to 50, above 50 to 200, above 200.

    The lowest band is open above (``< 10``), the others are closed above, so
    50 and 200 fall in the lower band.  Empty bands have no row.
    """
    low, mid, high = (F.lit(e).cast(MONEY) for e in edges)
    amount = F.col("amount_value")
    banded = (
        F.when(amount < low, 1).when(amount <= mid, 2).when(amount <= high, 3).when(amount.isNotNull(), 4)
    )
    labels = F.array(*[F.lit(x) for x in BAND_LABELS])
    return (
        valid.groupBy(banded.alias("band"))
        .agg(F.count(F.lit(1)).alias("n_txn"))
        .select(F.col("band").cast("int"), F.element_at(labels, F.col("band")).alias("label"), "n_txn")
        .orderBy("band")
    )


def high_amount_share(valid: DataFrame, above: int = 200, rare_below_pct: float = 10) -> DataFrame:
    """Count and share above ``above``; ``rare`` when the unrounded share is below ``rare_below_pct``."""
    agg = valid.agg(
        F.count_if(F.col("amount_value") > F.lit(above).cast(MONEY)).alias("n_high"),
        F.count(F.lit(1)).alias("n_valid"),
    )
    # Exact comparison of 100 * n_high / n_valid with the limit, in integers.
    rare = F.col("n_high") * 100 < F.col("n_valid") * F.lit(rare_below_pct)
    return agg.select(
        "n_high",
        "n_valid",
        percent(F.col("n_high"), F.col("n_valid")).alias("pct_high"),
        F.when(F.col("n_valid") > 0, F.when(rare, "rare").otherwise("frequent")).alias("verdict"),
    )


def exact_amount_quantile(valid: DataFrame, p: float = 0.5, buckets: int = 4096) -> DataFrame:
    """The smallest amount ``v`` with at least ``p`` of the valid amounts ``<= v``, exactly.

    Distributed selection by histogram refinement: the amounts (in cents) are
    checkpointed once, then each pass counts them per bucket of the remaining
    range with one aggregate and keeps only the bucket holding the target
    rank.  Each pass returns at most ``buckets`` counts, and the range shrinks
    by that factor per pass, so a few passes reach one cent without any task
    or the driver holding more than a histogram.
    """
    cents = valid.select((F.col("amount_value") * 100).cast("long").alias("c")).filter(F.col("c").isNotNull())
    spark = valid.sparkSession
    checkpoint_dir(spark)
    cents = cents.checkpoint(eager=True)
    n, lo, hi = cents.agg(F.count(F.lit(1)), F.min("c"), F.max("c")).first()
    if not n:
        return spark.createDataFrame([(None,)], f"median_amount {MONEY}")
    target = max(1, math.ceil(Fraction(str(p)) * n))
    below = 0
    while hi > lo:
        width = -(-(hi - lo + 1) // buckets)
        hist = (
            cents.filter((F.col("c") >= lo) & (F.col("c") <= hi))
            .groupBy(F.call_function("div", F.col("c") - lo, F.lit(width)).alias("b"))
            .count()
            .orderBy("b")
            .collect()
        )
        for row in hist:
            if below + row["count"] >= target:
                lo, hi = lo + row["b"] * width, min(hi, lo + row["b"] * width + width - 1)
                break
            below += row["count"]
        if width == 1:
            break
    value = spark.createDataFrame([(lo,)], "c long")
    return value.select((F.col("c") / 100).cast(MONEY).alias("median_amount"))
