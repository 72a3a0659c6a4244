"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("circuits", "races", "constructors", "drivers", "results", "lap_times", "pit_stops",
          "qualifying", "employees", "employee_updates")


def duck(source_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, bool):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "item"):
        return norm(v.item())
    return v


def spark_rows(df, drop=()):
    cols = [c for c in df.columns if c not in drop]
    return cols, [tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect()]


def duck_rows(source_dir: str, sql: str, drop=()):
    con = duck(source_dir)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    keep = [i for i, c in enumerate(cols) if c not in drop]
    rows = [tuple(norm(r[i]) for i in keep) for r in cur.fetchall()]
    return [cols[i] for i in keep], rows


def assert_same(df, source_dir: str, sql: str, drop=()):
    scols, srows = spark_rows(df, drop)
    dcols, drows = duck_rows(source_dir, sql, drop)
    assert scols == dcols, (scols, dcols)
    s, d = Counter(srows), Counter(drows)
    missing = list((d - s).elements())[:5]
    extra = list((s - d).elements())[:5]
    assert not missing and not extra, f"missing={missing} extra={extra} ({len(srows)} vs {len(drows)})"
    return len(srows)
