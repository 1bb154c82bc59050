"""Exact half-up rounding of ratios, identical on every engine.

Rounding a double (``round(1.005, 2)``) depends on the binary representation,
so ratios and means are rounded here with integer arithmetic:
``round_half_up(num / den, p) = (2 * num * 10^p + den) div (2 * den) / 10^p``.
The inputs are integral (counts, or money in cents), so the result is exact.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _idiv(num: Column, den: Column) -> Column:
    return F.call_function("div", num, den)


def half_up_ratio(num: Column, den: Column, places: int = 2) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals, as a double.

    ``num`` and ``den`` are integral columns; NULL when ``den`` is 0 or NULL.
    """
    scale = 10**places
    n = num.cast("long")
    d = den.cast("long")
    magnitude = _idiv(F.abs(n) * (2 * scale) + d, d * 2)
    return F.when(d > 0, F.signum(n) * magnitude / float(scale))


def percent(hits: Column, total: Column, places: int = 2) -> Column:
    """``100 * hits / total`` rounded half up; NULL when ``total`` is 0."""
    return half_up_ratio(hits.cast("long") * 100, total, places)


def half_up_mean_money(total: Column, count: Column, places: int = 2) -> Column:
    """Mean of decimal(…, 2) money from its exact sum and count, rounded half up."""
    cents = (total * 100).cast("long")
    return half_up_ratio(cents, count.cast("long") * 100, places)
