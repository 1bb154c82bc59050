from decimal import Decimal

from pyspark.sql import functions as F

from cardwatch.functions import half_up_mean_money, has_error, parse_money, parse_timestamp, percent


def test_parse_money_keeps_sign_and_rejects_text(spark):
    values = ["$1,200.50", "$-3.00", " $12.51 ", "391.36", "(5)", "n/a", "N/A", "", None, "NaN", "$12.345", "$1,232,000"]
    df = spark.createDataFrame([(v,) for v in values], "a string")
    got = [r[0] for r in df.select(parse_money(F.col("a"))).collect()]
    assert got == [
        Decimal("1200.50"),
        Decimal("-3.00"),
        Decimal("12.51"),
        Decimal("391.36"),
        None,
        None,
        None,
        None,
        None,
        None,
        Decimal("12.35"),
        Decimal("1232000.00"),
    ]


def test_parse_timestamp_accepts_one_shape_only(spark):
    values = [
        "2023-05-01 10:11:12",
        "2023-02-30 10:00:00",
        "2023/05/01 10:11:12",
        "2023-05-01T10:11:12",
        "01/05/2023 10:11",
        "not a date",
        None,
        "2023-05-01 24:00:00",
    ]
    df = spark.createDataFrame([(v,) for v in values], "d string")
    got = [r[0] for r in df.select(parse_timestamp(F.col("d")).cast("string")).collect()]
    assert got == ["2023-05-01 10:11:12", None, None, None, None, None, None, None]


def test_has_error_counts_white_space(spark):
    df = spark.createDataFrame([(None,), ("",), (" ",), ("Bad PIN",)], "e string")
    assert [r[0] for r in df.select(has_error(F.col("e"))).collect()] == [False, False, True, True]


def test_half_up_rounding_is_exact(spark):
    # 1/8 = 12.5% and 1/16000 = 0.00625% sit exactly on a half.
    df = spark.createDataFrame([(1, 8), (1, 16000), (2, 3), (0, 0), (1, 800)], "h long, n long")
    got = [r[0] for r in df.select(percent(F.col("h"), F.col("n"))).collect()]
    assert got == [12.5, 0.01, 66.67, None, 0.13]
    money = spark.createDataFrame([(Decimal("2.01"), 2), (Decimal("0.05"), 10)], "t decimal(18,2), n long")
    assert [r[0] for r in money.select(half_up_mean_money(F.col("t"), F.col("n"))).collect()] == [1.01, 0.01]
