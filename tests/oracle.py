"""Compare a Spark result with a DuckDB statement over the same landed tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from salesflow.sources.tables import SCHEMAS, table_path


def duckdb_rows(sql: str, base_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(base_dir, name)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def canonical(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return bool(v)
    if isinstance(v, (list, tuple)):
        return tuple(canonical(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def canonical_rows(rows) -> list[tuple]:
    return sorted((tuple(canonical(x) for x in r) for r in rows), key=_key)


def diff(spark_df, sql: str, base_dir: str, limit: int = 5) -> str | None:
    """None when equal as multisets of rows (columns matched by name), else a description."""
    cols, expected = duckdb_rows(sql, base_dir)
    if list(spark_df.columns) != cols:
        return f"columns differ: spark {spark_df.columns} vs sql {cols}"
    got = canonical_rows(spark_df.collect())
    exp = canonical_rows(expected)
    if got == exp:
        return None
    from collections import Counter
    g, e = Counter(got), Counter(exp)
    extra = list((g - e).elements())[:limit]
    missing = list((e - g).elements())[:limit]
    return f"rows {len(got)} vs {len(exp)}; only in spark: {extra}; only in sql: {missing}"
