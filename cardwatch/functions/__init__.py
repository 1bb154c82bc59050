"""Column-level helpers shared by the operators."""

from cardwatch.functions.money import parse_money
from cardwatch.functions.rounding import half_up_mean_money, half_up_ratio, percent
from cardwatch.functions.timefields import parse_timestamp, weekday_name
from cardwatch.functions.flags import has_error, strip_space

__all__ = [
    "has_error",
    "strip_space",
    "half_up_mean_money",
    "half_up_ratio",
    "parse_money",
    "parse_timestamp",
    "percent",
    "weekday_name",
]
