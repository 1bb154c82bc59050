"""Declared schemas of the raw inputs, exactly as delivered: money and dates are text.

Declaring them avoids an inference pass over the data and keeps column types
stable whatever the file format.
"""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


TRANSACTIONS = _schema(
    ("id", LongType()),
    ("date", StringType()),
    ("card_id", LongType()),
    ("amount", StringType()),
    ("merchant_id", LongType()),
    ("merchant_city", StringType()),
    ("zip", DoubleType()),
    ("mcc", IntegerType()),
    ("errors", StringType()),
)

CARDS = _schema(
    ("id", LongType()),
    ("client_id", LongType()),
    ("card_brand", StringType()),
    ("card_type", StringType()),
    ("expires", StringType()),
    ("has_chip", StringType()),
    ("num_cards_issued", IntegerType()),
    ("credit_limit", StringType()),
    ("acct_open_date", StringType()),
    ("year_pin_last_changed", IntegerType()),
    ("card_on_dark_web", StringType()),
)

USERS = _schema(
    ("id", LongType()),
    ("current_age", IntegerType()),
    ("retirement_age", IntegerType()),
    ("birth_year", IntegerType()),
    ("birth_month", IntegerType()),
    ("gender", StringType()),
    ("address", StringType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("per_capita_income", StringType()),
    ("yearly_income", StringType()),
    ("total_debt", StringType()),
    ("credit_score", IntegerType()),
    ("num_credit_cards", IntegerType()),
)

MCC_CODES = _schema(("mcc_code", StringType()), ("merchant_category", StringType()))

FRAUD_LABELS = _schema(("transaction_id", LongType()), ("is_fraud", StringType()))

SCHEMAS = {
    "transactions_data": TRANSACTIONS,
    "cards_data": CARDS,
    "users_data": USERS,
    "mcc_codes": MCC_CODES,
    "fraud_labels": FRAUD_LABELS,
}
