"""Helpers comparing Spark results with DuckDB reference SQL as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import os

TABLES = ["documents", "topic_messages", "schema_history_records", "source_columns", "product_rows_early", "product_rows_late"]


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).normalize()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def rows_of(records) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in records), key=repr)


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(df, tables_dir: str, sql: str) -> None:
    scols, srows = spark_rows(df)
    dcols, drows = duckdb_rows(tables_dir, sql)
    assert scols == dcols, (scols, dcols)
    a, b = rows_of(srows), rows_of(drows)
    if a != b:
        only_spark = [r for r in a if r not in b][:5]
        only_sql = [r for r in b if r not in a][:5]
        raise AssertionError(f"{len(a)} vs {len(b)} rows; spark only {only_spark}; sql only {only_sql}")
