"""Versions of rows over time, from full exports of a table."""

import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def next_versions(history: DataFrame | None, export: DataFrame, key: str, date: datetime.date) -> DataFrame:
    """``history`` after the ``export`` of ``date``: each row's attributes with ``valid_from`` and ``valid_to``.

    A version ends where a later export lacks the row or holds other
    attributes (two NULLs are equal), and the open one has no ``valid_to``.
    A row that returns starts a new version.  ``export`` has one row per ``key``.
    """
    others = [c for c in export.columns if c != key]
    columns = [key, "valid_from", "valid_to", *others]
    since, never = F.lit(date).alias("valid_from"), F.lit(None).cast("date").alias("valid_to")
    if history is None:
        return export.select(key, since, never, *others)
    running = history.filter(F.col("valid_to").isNull())
    same = reduce(lambda a, b: a & b, [F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in [key, *others]])
    met = running.alias("old").join(export.alias("new"), F.col(f"old.{key}") == F.col(f"new.{key}"), "full_outer")
    ended = F.when(~same, F.lit(date)).alias("valid_to")
    old = F.when(F.col(f"old.{key}").isNotNull(), F.struct(f"old.{key}", "old.valid_from", ended, *[f"old.{c}" for c in others]))
    new = F.when(~same & F.col(f"new.{key}").isNotNull(), F.struct(f"new.{key}", since, never, *[f"new.{c}" for c in others]))
    versions = met.select(F.explode(F.array_compact(F.array(old, new))).alias("version")).select("version.*")
    return history.filter(F.col("valid_to").isNotNull()).select(columns).unionByName(versions)
