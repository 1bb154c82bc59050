"""Load the raw tables of a data folder by name, with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from cardwatch.sources.schemas import SCHEMAS

TRANSACTIONS = "transactions_data"
CARDS = "cards_data"
USERS = "users_data"
MCC_CODES = "mcc_codes"
FRAUD_LABELS = "fraud_labels"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_as_delivered(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the columns and types its own footer states, for profiling."""
    return spark.read.parquet(table_path(folder, name))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the declared schema of ``name``.

    Parquet carries its own footer schema, so no inference pass runs; the
    declared schema pins the column types and drops columns nobody reads.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
