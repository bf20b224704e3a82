"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import os

import duckdb

from marquee.sources.tables import TABLE_NAMES


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLE_NAMES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    """A comparable, hashable form of one value from either engine."""
    if v is None:
        return None
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return f"{v:.2f}" if v == v.quantize(decimal.Decimal("0.01")) else str(v.normalize())
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, norm(x)) for k, x in v.asDict().items()))
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(df, tables_dir: str, sql: str) -> int:
    """Assert the Spark DataFrame and the SQL give the same multiset of rows."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(tables_dir, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    s = sorted((tuple(norm(v) for v in r) for r in s_rows), key=lambda r: json.dumps(r, default=str))
    d = sorted((tuple(norm(v) for v in r) for r in d_rows), key=lambda r: json.dumps(r, default=str))
    if s != d:
        only_s = [r for r in s if r not in d][:5]
        only_d = [r for r in d if r not in s][:5]
        raise AssertionError(f"{len(s)} vs {len(d)} rows; spark only {only_s}; sql only {only_d}")
    return len(s)
