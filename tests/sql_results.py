"""Results of SQL statements over the test tables, and comparable forms of rows."""

from __future__ import annotations

import duckdb

TABLES = ["access_lines", "word_lines", "user_day_lines", "pairs_a", "pairs_b", "ints_a", "ints_b", "orders", "lineitem", "events"]


def duck_for(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def normalise(value):
    """Comparable form of a Spark or DuckDB value (rows, structs and lists become tuples)."""
    if hasattr(value, "asDict"):
        return tuple(normalise(v) for v in value.asDict().values())
    if isinstance(value, dict):
        return tuple(normalise(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, float):
        return round(value, 9)
    return value


def as_multiset(rows) -> list:
    return sorted((normalise(tuple(r)) for r in rows), key=repr)
