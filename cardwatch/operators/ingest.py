"""Cleaning of the raw inputs into the typed relations every later job reads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.functions import has_error, parse_money, parse_timestamp, weekday_name

# Columns of the valid transactions, in order.
VALID_COLUMNS = [
    "id",
    "card_id",
    "merchant_id",
    "merchant_city",
    "zip",
    "mcc",
    "errors",
    "amount_value",
    "ts",
    "txn_date",
    "hour",
    "weekday",
    "month",
    "day_of_month",
    "has_error",
]


def with_amount(txn: DataFrame) -> DataFrame:
    """Add ``amount_value``: the parsed amount, NULL when the text is no number."""
    return txn.withColumn("amount_value", parse_money(F.col("amount")))


def time_features(txn: DataFrame, source: str = "date") -> DataFrame:
    """Add ``ts``, ``txn_date``, ``hour``, ``weekday``, ``month`` and ``day_of_month``.

    An unparsable time gives NULL fields and the row stays.  All fields are
    wall-clock values of a ``timestamp_ntz``, so no session time zone moves them.
    """
    return with_time_fields(txn.withColumn("ts", parse_timestamp(F.col(source))))


def with_time_fields(txn: DataFrame) -> DataFrame:
    """Calendar fields of the ``ts`` column: date, hour, weekday, month, day of month."""
    return (
        txn.withColumn("txn_date", F.to_date("ts"))
        .withColumn("hour", F.hour("ts"))
        .withColumn("weekday", weekday_name(F.col("txn_date")))
        .withColumn("month", F.month("ts"))
        .withColumn("day_of_month", F.dayofmonth("ts"))
    )


def valid_amount(amount_value: Column) -> Column:
    return amount_value.isNotNull() & (amount_value > 0)


TIME_FIELDS = ("txn_date", "hour", "weekday", "month", "day_of_month")


def refunds(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Money given back: one row per id with a negative parsed amount, in the columns of :func:`valid_transactions`."""
    return _parsed_once(raw, F.col("amount_value") < 0, columns)


def valid_transactions(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Purchases every later job reads: one row per id with a positive parsed amount.

    ``columns`` names the valid columns a consumer needs (``id`` is always
    kept); only those are parsed and shuffled.  Repeated deliveries of an id
    are identical copies in every column, so dropping duplicate rows of the
    needed columns keeps one row per id.  That runs as a hash aggregate with
    partial aggregation before the shuffle, where a de-duplication keyed by id
    alone needs a sort-based aggregate of the text columns.  Invalid amounts
    are filtered before the shuffle.
    """
    return _parsed_once(raw, F.col("amount_value") > 0, columns)


def _parsed_once(raw: DataFrame, wanted_amount: Column, columns: list[str] | None) -> DataFrame:
    wanted = VALID_COLUMNS if columns is None else ["id"] + [c for c in VALID_COLUMNS if c in columns and c != "id"]
    unknown = set(columns or []) - set(VALID_COLUMNS)
    if unknown:
        raise ValueError(f"not a valid-transaction column: {sorted(unknown)}")
    base = []
    for c in wanted:
        source = "ts" if c in TIME_FIELDS else c
        if source not in base:
            base.append(source)
    # The error flag is derived before the shuffle, so the error text travels only where it is asked for.
    exprs = {"ts": parse_timestamp(F.col("date")).alias("ts"), "has_error": has_error(F.col("errors")).alias("has_error")}
    parsed = with_amount(raw).filter(wanted_amount).select(*[exprs.get(c, F.col(c)) for c in base])
    unique = parsed.dropDuplicates()
    if "ts" in base:
        unique = with_time_fields(unique)
    return unique.select(*wanted)


def rejected_transactions(raw: DataFrame) -> DataFrame:
    """Raw rows set aside by :func:`valid_transactions`: NULL, zero or negative amount, raw values kept."""
    return with_amount(raw).filter(~valid_amount(F.col("amount_value")))


def clean_cards(cards: DataFrame) -> DataFrame:
    """One row per card id with the parsed credit limit and the attributes joins need."""
    # Rows repeating a card id are identical copies: dropping duplicate rows
    # keeps one per id with a hash aggregate.
    return cards.select(
        F.col("id").alias("card_id"),
        "client_id",
        "card_brand",
        "card_type",
        "card_on_dark_web",
        parse_money(F.col("credit_limit")).alias("credit_limit"),
        "has_chip",
        "year_pin_last_changed",
    ).dropDuplicates()


def clean_users(users: DataFrame) -> DataFrame:
    """One row per client with the parsed yearly income."""
    return users.select(
        F.col("id").alias("user_id"),
        "current_age",
        "gender",
        "credit_score",
        parse_money(F.col("yearly_income")).alias("yearly_income"),
        "num_credit_cards",
    )


WHOLE_NUMBER = r"^[0-9]+$"


def mcc_dictionary(codes: DataFrame) -> DataFrame:
    """``(mcc_code int, merchant_category)`` from the code/label table.

    Codes are trimmed; rows whose code is not a whole number are dropped.  Two
    codes may share one label and both rows stay.
    """
    code = F.trim(F.col("mcc_code"))
    return codes.filter(code.rlike(WHOLE_NUMBER)).select(
        code.try_cast("int").alias("mcc_code"), "merchant_category"
    ).filter(F.col("mcc_code").isNotNull())


def mcc_dictionary_from_wide(wide: DataFrame) -> DataFrame:
    """Codes and labels from a wide row with one column per code (a JSON object read by Spark's JSON reader).

    Every column becomes one (code, label) row; codes that are not whole
    numbers are dropped as in :func:`mcc_dictionary`.
    """
    pairs = wide.unpivot([], wide.columns, "mcc_code", "merchant_category")
    return mcc_dictionary(pairs.filter(F.col("merchant_category").isNotNull()))


def mcc_dictionary_from_json(documents: DataFrame, text_col: str = "value") -> DataFrame:
    """Codes and labels from whole-text JSON documents, each one object of code -> label.

    The object is parsed into a map and exploded, so the number of keys is not
    fixed in advance and no wide row with one column per code is built.
    """
    pairs = documents.select(
        F.explode(F.from_json(F.col(text_col), "map<string,string>")).alias("mcc_code", "merchant_category")
    )
    return mcc_dictionary(pairs)
