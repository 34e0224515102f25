"""Compare a Spark result with a DuckDB result as multisets of rows.

Doubles compare with a relative tolerance (NaN equals NaN), timestamps as UTC instants,
maps as sorted entries and arrays element by element.
"""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["access_lines", "point_feed", "metric_points", "quote_records"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{tables_dir}/{name}.parquet'")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((_norm(k), _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        if v and all(isinstance(e, tuple) and len(e) == 2 for e in v) and False:
            return tuple(v)
        return tuple(_norm(e) for e in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v.asDict().values())
    return v


def _key(row):
    return tuple("" if x is None else (f"{x:.9g}" if isinstance(x, float) else str(x)) for x in row)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return df.columns, [tuple(_norm(v) for v in r) for r in rows]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = rel.columns
    out = []
    for r in rel.fetchall():
        out.append(tuple(_norm(v) for v in r))
    return cols, out


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def diff(spark_result, duck_result, columns: list[str] | None = None) -> str | None:
    """None when the results match; else a short description of the first difference."""
    scols, srows = spark_result
    dcols, drows = duck_result
    if columns is not None and list(scols) != list(columns):
        return f"columns {scols} != {columns}"
    if [c.lower() for c in scols] != [c.lower() for c in dcols]:
        return f"columns {scols} != oracle {dcols}"
    if len(srows) != len(drows):
        return f"{len(srows)} rows != oracle {len(drows)}"
    srows = sorted(srows, key=_key)
    drows = sorted(drows, key=_key)
    for a, b in zip(srows, drows):
        if not _close(a, b):
            return f"row {a} != oracle {b}"
    return None
