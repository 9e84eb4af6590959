"""Row-for-row comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import datetime
import math
import os
from decimal import Decimal

import duckdb

RAW_TABLES = ("pet_sales_a", "pet_sales_b", "sale_files")


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in RAW_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, Decimal):
        return round(float(v), 9)
    if isinstance(v, datetime.datetime):
        return v.date() if v.time() == datetime.time() else v
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalise(rows, ordered: bool):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return out if ordered else sorted(out, key=_key)


def assert_same(df, folder: str, sql: str, ordered: bool = False) -> None:
    """Fails unless the Spark frame and the DuckDB statement give the same rows."""
    names, expected = duck_rows(folder, sql)
    assert df.columns == names, (df.columns, names)
    actual = [tuple(r) for r in df.collect()]
    a = normalise(actual, ordered)
    e = normalise(expected, ordered)
    assert len(a) == len(e), (len(a), len(e))
    diffs = [(x, y) for x, y in zip(a, e) if x != y]
    assert not diffs, f"{len(diffs)} rows differ, e.g. {diffs[:3]}"
