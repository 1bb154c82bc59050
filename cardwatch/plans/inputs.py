"""The relations most jobs start from, built lazily from a data folder's raw tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators import enrich as enrich_ops
from cardwatch.operators import indicators, ingest, rules, scoring
from cardwatch.plans.settings import materialize
from cardwatch.sources import tables
from cardwatch.sources.tables import read_table


@dataclass(frozen=True)
class CleanedFolder:
    """A data folder whose valid transactions are already written as the dataset ``valid_path``.

    Reports take it in place of the folder's path and then read that dataset
    instead of parsing and de-duplicating the raw transactions again.
    """

    folder: str
    valid_path: str


DataFolder = str | CleanedFolder


def _table(spark: SparkSession, data_dir: DataFolder, name: str) -> DataFrame:
    return read_table(spark, data_dir.folder if isinstance(data_dir, CleanedFolder) else data_dir, name)


def raw_transactions(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    return _table(spark, data_dir, tables.TRANSACTIONS)


# Valid-transaction columns read by the card-day and card indicators.
DAILY_INPUT = ["card_id", "txn_date", "amount_value", "merchant_city", "has_error", "hour"]

# Those behind the figures of a card's earlier purchases.
HISTORY_INPUT = ["card_id", "ts", "amount_value", "merchant_id", "merchant_city", "has_error"]


def valid(spark: SparkSession, data_dir: DataFolder, *columns: str) -> DataFrame:
    """Valid transactions; with ``columns``, only those (and ``id``) are parsed and shuffled."""
    if isinstance(data_dir, CleanedFolder):
        written = spark.read.parquet(data_dir.valid_path)
        return written.select("id", *[c for c in columns if c != "id"]) if columns else written
    return ingest.valid_transactions(raw_transactions(spark, data_dir), list(columns) or None)


def valid_once(spark: SparkSession, data_dir: DataFolder, purpose: str, *columns: str) -> DataFrame:
    """Valid transactions written once, for jobs that read them in several branches."""
    if isinstance(data_dir, CleanedFolder):
        return valid(spark, data_dir, *columns)
    return materialize(spark, valid(spark, data_dir, *columns), purpose)


def cards(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    return ingest.clean_cards(_table(spark, data_dir, tables.CARDS))


def users(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    return ingest.clean_users(_table(spark, data_dir, tables.USERS))


def mcc(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    return ingest.mcc_dictionary(_table(spark, data_dir, tables.MCC_CODES))


def fraud_labels(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    """``id`` and ``is_fraud`` of the transactions whose nature is known."""
    labels = _table(spark, data_dir, tables.FRAUD_LABELS)
    return labels.select(F.col("transaction_id").alias("id"), F.coalesce(F.col("is_fraud") == "Yes", F.lit(False)).alias("is_fraud"))


def enriched(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    return enrich_ops.enrich(
        valid(spark, data_dir), mcc(spark, data_dir), cards(spark, data_dir), users(spark, data_dir)
    )


def daily(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    return indicators.daily_card_indicators(valid(spark, data_dir, *DAILY_INPUT))


def lifetime(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    return indicators.card_indicators(valid(spark, data_dir, *DAILY_INPUT))


def flagged(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    return rules.suspicious_days(daily(spark, data_dir))


def scored(spark: SparkSession, data_dir: DataFolder) -> DataFrame:
    return scoring.risk_scores(daily(spark, data_dir))
