"""The history of each card's attributes, kept up to date from full exports of the card table."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators.versions import next_versions
from cardwatch.plans.settings import path_exists
from cardwatch.sources.sinks import current_path, read_dataset, write_dataset

DATASET = "card_history"


def take_in_export(spark: SparkSession, export: DataFrame, date: datetime.date, out_dir: str) -> DataFrame:
    """Bring the stored history up to the cleaned cards of one ``date`` and return it.

    Exports come in the order of their dates.  Taking in the latest one again
    changes nothing; one older than the latest change is refused.
    """
    known = None
    if path_exists(spark, current_path(spark, out_dir, DATASET)):
        known = read_dataset(spark, out_dir, DATASET)
        latest = known.agg(F.greatest(F.max("valid_from"), F.max("valid_to"))).first()[0]
        if latest and date < latest:
            raise ValueError(f"the export of {date} is older than the history, which reaches {latest}")
    write_dataset(next_versions(known, export, "card_id", date), out_dir, DATASET)
    return read_dataset(spark, out_dir, DATASET)


def cards_at(history: DataFrame, date: datetime.date) -> DataFrame:
    """The cards as they were exported on ``date``."""
    then = F.lit(date)
    current = (F.col("valid_from") <= then) & (F.col("valid_to").isNull() | (F.col("valid_to") > then))
    return history.filter(current).drop("valid_from", "valid_to")
