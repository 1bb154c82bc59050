"""Alert limits that keep the number of alerts within what investigators can handle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.rounding import half_up_ratio

MEASURES = ("n_txn", "n_cities", "total_amount", "risk_score")


def calibrate_alert_limits(scores: DataFrame, budget: int = 5, cutoff: str = "2023-10-01") -> DataFrame:
    """For each measure of a card-day, the lowest limit with at most ``budget`` alerts a day before ``cutoff``, and what it gives afterwards.

    A card-day alerts when its measure lies above the limit.  With room for k
    alerts in all, that limit is the measure's value at place k + 1 from above,
    so only the top of each measure is sorted, not the table.
    """
    dated = scores.filter(F.col("txn_date").isNotNull()).select("txn_date", *[F.col(m).cast("decimal(18,2)").alias(m) for m in MEASURES])
    before = F.col("txn_date") < F.lit(cutoff).cast("date")
    room = budget * dated.filter(before).select("txn_date").distinct().count()
    limits = None
    for measure in MEASURES:
        top = dated.filter(before & F.col(measure).isNotNull()).select(F.col(measure).alias("value")).orderBy(F.desc("value")).limit(room + 1)
        row = top.agg(F.min("value").alias("alert_limit")).select(F.lit(measure).alias("measure"), "alert_limit")
        limits = row if limits is None else limits.unionByName(row)
    periods = dated.agg(F.count_distinct(F.when(before, F.col("txn_date"))).alias("days"), F.count_distinct(F.when(~before, F.col("txn_date"))).alias("later_days"))
    values = dated.select(before.alias("before"), F.explode(F.map_from_arrays(F.array(*map(F.lit, MEASURES)), F.array(*MEASURES))).alias("measure", "value"))
    alerts = values.join(limits, "measure").filter("value > alert_limit").groupBy("measure").agg(
        F.count_if("before").alias("alerts"), F.count_if(~F.col("before")).alias("later_alerts")
    )

    def per_day(count: str, days: str):
        rate = half_up_ratio(F.coalesce(F.col(count), F.lit(0)), F.col(days))
        return F.when(F.col("alert_limit").isNotNull(), rate)

    return limits.join(alerts, "measure", "left").crossJoin(periods).select(
        "measure", "alert_limit", per_day("alerts", "days").alias("alerts_per_day"), per_day("later_alerts", "later_days").alias("later_alerts_per_day")
    )
