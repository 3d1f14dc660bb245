"""Compare a Spark result with a DuckDB statement of the same report.

Both sides are turned into lists of normalised Python tuples and compared as
multisets: decimals and floats within a small relative tolerance, lists
element by element, everything else exactly.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["count_files", "count_lines", "recon_files", "recon_lines", "materials"]


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (decimal.Decimal, float, int)) and not isinstance(v, bool):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _key(row):
    return tuple("" if v is None else repr(v) if not isinstance(v, float) else f"{v:.4f}" for v in row)


def _close(a, b, rel=1e-9, abs_tol=1e-6):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def spark_rows(df, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df.collect()]


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(row[i]) for i in idx) for row in rel.fetchall()]


def compare(spark_df, con, sql, columns=None):
    """Return a list of differences (empty when the results agree)."""
    columns = columns or spark_df.columns
    left = sorted(spark_rows(spark_df, columns), key=_key)
    right = sorted(duck_rows(con, sql, columns), key=_key)
    problems = []
    if len(left) != len(right):
        problems.append(f"row count {len(left)} (spark) != {len(right)} (duckdb)")
    # Rows sorted the same way line up; only rows that do not are searched.
    rest_left, rest_right = [], []
    for a, b in zip(left, right):
        if not all(_close(x, y) for x, y in zip(a, b)):
            rest_left.append(a)
            rest_right.append(b)
    rest_left += left[len(right):]
    rest_right += right[len(left):]
    for row in rest_left:
        for i, other in enumerate(rest_right):
            if all(_close(a, b) for a, b in zip(row, other)):
                del rest_right[i]
                break
        else:
            problems.append(f"only in spark: {row}")
            if len(problems) > 5:
                break
    for row in rest_right[:5]:
        problems.append(f"only in duckdb: {row}")
    return problems
