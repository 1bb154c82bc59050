"""Money text such as ``$1,232.38`` or `` $12.51 `` to an exact decimal."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 2)


def parse_money(col: Column) -> Column:
    """Drop every ``$`` and ``,`` and read a decimal(18,2); surrounding white space is ignored.

    More than two decimal places round half up; the sign is kept.  Text that is
    not a number afterwards (``''``, ``N/A``, ``NaN``) becomes NULL instead of
    failing the job, so ANSI mode stays on.  ``translate`` is a per-character
    map, far cheaper than a regular expression on the hottest column.
    """
    return F.translate(col.cast("string"), "$,", "").try_cast(MONEY)
