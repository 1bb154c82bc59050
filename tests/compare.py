"""Order-insensitive comparison of a Spark result with DuckDB rows."""

import decimal

import duckdb

TABLES = ["transactions_data", "cards_data", "users_data", "mcc_codes", "fraud_labels"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def normalised(rows) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)
