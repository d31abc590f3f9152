"""Helpers to compare Spark results with DuckDB results of the reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ["listing_scrapes", "lga_codes", "lga_suburbs", "census_persons", "census_medians"]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run SQL in DuckDB over the data folder's tables registered as views."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int,)):
        return float(v)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalise(rows, columns: list[str] | None = None, names: list[str] | None = None) -> Counter:
    """Rows as a multiset of normalised tuples, optionally picking columns by name."""
    out = Counter()
    for r in rows:
        values = list(r.asDict().values()) if hasattr(r, "asDict") else list(r)
        if columns is not None:
            idx = {n: i for i, n in enumerate(names)}
            values = [values[idx[c]] for c in columns]
        out[tuple(_norm(v) for v in values)] += 1
    return out


def diff(spark_rows, spark_cols: list[str], duck_names: list[str], duck_rows) -> str:
    """Empty when the multisets agree; otherwise a short description of the difference."""
    a = normalise(spark_rows)
    b = normalise(duck_rows, spark_cols, duck_names)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:5]
    only_b = list((b - a).elements())[:5]
    return f"spark {sum(a.values())} rows, sql {sum(b.values())} rows\nonly spark: {only_a}\nonly sql: {only_b}"
