"""How far the distribution of figures has moved between a training period and later months."""

from collections.abc import Callable
from math import inf, nextafter

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Edges per period and feature; a bin between two of them holds at most a 400th of each period's values, or one single value.
_STEPS = 400


def _splits(periods: list, feature: str) -> list[float]:
    """Bin borders from the quantiles of every period; each quantile itself gets a bin of its own, so that frequent values stay apart."""
    edges = {e for row in periods for e in row[feature] or []}
    return [-inf, *sorted(edges | {nextafter(e, inf) for e in edges}), inf]


def feature_drift(figures: DataFrame, features: list[str], store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Per feature and month: values in the training period, in the month, and the ``drift`` between the two.

    ``figures`` has one column per feature and ``month``, which is NULL in the
    training period.  ``drift`` is the largest difference between the two
    cumulative distributions, from 0 (equal) to 1 (no overlap), within 0.005;
    NULL values are left out, and it is NULL if a side has no values.
    ``store`` writes a table and returns it read back.

    One pass finds quantiles of every period, whose union gives common bins, and
    a second counts the bins.  What the Spark driver holds grows with the number
    of months, not with the rows.
    """
    figures = store(figures.select("month", *[F.col(f).cast("double").alias(f) for f in features]))
    at = F.array(*[F.lit(i / _STEPS) for i in range(_STEPS + 1)])
    periods = figures.groupBy("month").agg(*[F.percentile_approx(f, at, 10_000).alias(f) for f in features]).collect()
    bins = Bucketizer(inputCols=features, outputCols=[f"_{f}" for f in features], splitsArray=[_splits(periods, f) for f in features], handleInvalid="keep")
    placed = F.array(*[F.struct(F.lit(f).alias("feature"), F.when(F.col(f).isNotNull(), F.col(f"_{f}")).alias("bin")) for f in features])
    counted = bins.transform(figures).select("month", F.inline(placed)).groupBy("month", "feature", "bin").agg(F.count(F.lit(1)).alias("n"))
    # From here on the rows are bins, a few thousand for each feature and month.
    counted = store(counted)
    later = counted.filter(F.col("month").isNotNull())
    months = later.select("month").distinct()
    nothing = F.lit(0).cast("long")
    training = counted.filter(F.col("month").isNull()).drop("month").crossJoin(months)
    both = later.select("month", "feature", "bin", nothing.alias("old"), F.col("n").alias("new")).unionByName(
        training.select("month", "feature", "bin", F.col("n").alias("old"), nothing.alias("new"))
    )
    key = ["feature", "month"]
    # Rows without a value keep the feature in the result and count nowhere.
    both = both.groupBy(*key, "bin").agg(*[F.when(F.col("bin").isNotNull(), F.sum(c)).otherwise(0).alias(c) for c in ("old", "new")])
    upto = Window.partitionBy(*key).orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)
    sums = both.select(*key, "old", "new", F.sum("old").over(upto).alias("_old"), F.sum("new").over(upto).alias("_new"))
    whole = Window.partitionBy(*key)
    shares = sums.select(*key, "_old", "_new", F.sum("old").over(whole).alias("n_training"), F.sum("new").over(whole).alias("n_month"))
    apart = F.abs(F.try_divide("_old", "n_training") - F.try_divide("_new", "n_month"))
    return shares.groupBy(*key, "n_training", "n_month").agg(F.max(apart).alias("drift"))
