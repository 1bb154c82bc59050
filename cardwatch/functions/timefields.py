"""Wall-clock time parsing, free of any session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

# The one accepted shape of a transaction time.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def parse_timestamp(col: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text to ``timestamp_ntz``; any other shape or an impossible day is NULL."""
    return F.when(col.rlike(TIMESTAMP_PATTERN), col.try_cast(TimestampNTZType()))


def weekday_name(date_col: Column) -> Column:
    """Full English weekday name (``Monday`` ... ``Sunday``) of a date column."""
    return F.date_format(date_col, "EEEE")
