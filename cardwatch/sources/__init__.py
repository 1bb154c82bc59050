"""Readers and writers: declared-schema table loading, CSV, JSON and Parquet datasets."""

from cardwatch.sources.schemas import SCHEMAS
from cardwatch.sources.tables import read_table

__all__ = ["SCHEMAS", "read_table"]
