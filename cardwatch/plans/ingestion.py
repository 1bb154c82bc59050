"""Ingest jobs: clean each raw table, set rejected rows aside, write the enriched transactions."""

from pyspark.sql import DataFrame, SparkSession

from cardwatch.operators import enrich, ingest
from cardwatch.plans import inputs
from cardwatch.plans.settings import results_dir
from cardwatch.sources import tables
from cardwatch.sources.files import read_csv, read_json_document
from cardwatch.sources.schemas import TRANSACTIONS
from cardwatch.sources.sinks import write_dataset
from cardwatch.sources.tables import read_table


def ingest_transaction_frame(spark: SparkSession, raw: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Write the valid transactions of ``raw`` and its rejected rows; return the valid ones.

    ``valid_transactions`` holds one row per id with a positive amount and its
    parsed time fields; ``rejected_transactions`` keeps the raw values of rows
    whose amount is NULL, zero or negative.
    """
    folder = out_dir or results_dir(spark)
    write_dataset(ingest.rejected_transactions(raw), folder, "rejected_transactions")
    path = write_dataset(ingest.valid_transactions(raw), folder, "valid_transactions")
    return spark.read.parquet(path)


def ingest_transactions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read raw transactions by their declared schema and produce (and write) the valid ones."""
    return ingest_transaction_frame(spark, read_table(spark, data_dir, tables.TRANSACTIONS), out_dir)


def ingest_csv_transactions(spark: SparkSession, csv_path: str, out_dir: str | None = None) -> DataFrame:
    """Valid transactions from headered CSV exports read by header name with the declared schema."""
    return ingest_transaction_frame(spark, read_csv(spark, csv_path, TRANSACTIONS), out_dir)


def ingest_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per card with parsed credit limit."""
    return inputs.cards(spark, data_dir)


def ingest_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per client with parsed yearly income."""
    return inputs.users(spark, data_dir)


def load_mcc_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer merchant codes with their labels."""
    return inputs.mcc(spark, data_dir)


def load_mcc_json(spark: SparkSession, json_path: str) -> DataFrame:
    """Integer merchant codes with their labels from a JSON document of code -> label pairs."""
    return ingest.mcc_dictionary_from_json(read_json_document(spark, json_path))


def enrich_transactions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid transactions with category, card and client attributes; written as ``transactions_enriched``."""
    enriched = enrich.enrich(
        inputs.valid(spark, data_dir),
        inputs.mcc(spark, data_dir),
        inputs.cards(spark, data_dir),
        inputs.users(spark, data_dir),
    )
    path = write_dataset(enriched, out_dir or results_dir(spark), "transactions_enriched")
    return spark.read.parquet(path)
