"""Boolean flags derived from raw text columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_error(errors: Column) -> Column:
    """True when the error text is neither NULL nor empty; white space alone counts as an error."""
    return errors.isNotNull() & (errors != "")


def strip_space(text: Column) -> Column:
    """Text without leading and trailing white space of any kind."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")
