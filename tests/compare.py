"""Compare a Spark result with a DuckDB reference result as multisets of rows."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = ["readings", "reading_lines", "raw_messages", "enriched_messages", "events"]


def duck_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, bytes | bytearray):
        return bytes(v)
    return v


def normalise(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def diff(spark_rows, duck_rows, digits: int = 9) -> tuple[Counter, Counter]:
    a, b = normalise(spark_rows, digits), normalise(duck_rows, digits)
    return a - b, b - a
