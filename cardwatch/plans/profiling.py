"""Profiling jobs over the raw tables of a data folder, nothing filtered."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from cardwatch.operators import profile
from cardwatch.plans import inputs
from cardwatch.sources import tables
from cardwatch.sources.files import read_csv_text
from cardwatch.sources.tables import read_as_delivered, read_table


def volumetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of the raw inputs: rows, distinct ids, cards, clients, merchants and ratios."""
    return profile.volumetry(
        read_table(spark, data_dir, tables.TRANSACTIONS),
        read_table(spark, data_dir, tables.CARDS),
        read_table(spark, data_dir, tables.USERS),
    )


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the raw transactions."""
    return profile.missing_values(read_as_delivered(spark, data_dir, tables.TRANSACTIONS))


def quality_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw transactions with an unusable amount, no merchant code or an error."""
    return profile.quality_issues(read_table(spark, data_dir, tables.TRANSACTIONS))


def column_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type of every raw column and the values in it that need cleaning."""
    names = [tables.TRANSACTIONS, tables.CARDS, tables.USERS]
    return profile.column_audit({n: read_as_delivered(spark, data_dir, n) for n in names})


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """References to unknown cards, clients and merchant codes."""
    return profile.orphan_references(
        read_table(spark, data_dir, tables.TRANSACTIONS),
        read_table(spark, data_dir, tables.CARDS),
        read_table(spark, data_dir, tables.USERS),
        inputs.mcc(spark, data_dir),
    )


def duplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction ids delivered more than once, and whether the copies agree."""
    return profile.duplicate_transactions(read_table(spark, data_dir, tables.TRANSACTIONS))


def file_type_audit(spark: SparkSession, csv_paths: dict[str, str]) -> DataFrame:
    """What the values of raw CSV exports really are, by table and column, to find columns that a declared schema would misread."""
    audits = [profile.found_types(name, read_csv_text(spark, path, line_breaks=True)) for name, path in csv_paths.items()]
    return reduce(DataFrame.unionByName, audits)
