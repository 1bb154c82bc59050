"""Stand-in inputs for tests: the given transactions cut into ordered pieces (test helper)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.sources.tables import read_table


def ordered_pieces(spark: SparkSession, data_dir: str, n: int) -> list[DataFrame]:
    """transactions_data cut into ``n`` pieces in id order, repeats kept where delivered."""
    raw = read_table(spark, data_dir, "transactions_data")
    lo, hi = raw.agg(F.min("id"), F.max("id")).first()
    size = (hi - lo) // n + 1
    return [raw.filter((F.col("id") >= lo + i * size) & (F.col("id") < lo + (i + 1) * size)) for i in range(n)]
