"""Hand-built raw rows for boundary tests (all values are made up for the tests)."""

from pyspark.sql import DataFrame, SparkSession

from cardwatch.sources.schemas import CARDS, MCC_CODES, TRANSACTIONS, USERS


def txn(id, date, card_id, amount, city="A", mcc=5411, errors=None, merchant_id=1, zip=None):
    return (id, date, card_id, amount, merchant_id, city, zip, mcc, errors)


def transactions(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, TRANSACTIONS)


def card(id, client_id, dark="No", card_type="Debit", brand="B1", limit="$1,000"):
    return (id, client_id, brand, card_type, "01/2030", "YES", 1, limit, "01/2015", 2020, dark)


def cards(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, CARDS)


def user(id, score=700, age=40, income="$50000"):
    return (id, age, 67, 1980, 1, "Female", "1 Made Up Street", 0.0, 0.0, "$20000", income, "$1000", score, 2)


def users(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, USERS)


def mcc(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, MCC_CODES)
