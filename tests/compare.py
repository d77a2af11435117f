"""Order-insensitive comparison of a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ["listings", "catalog", "trims", "categories", "geo", "city_factors", "book", "appraisals",
          "matches", "deals", "predictions", "requests"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, round(v, 6))
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, (list, tuple)):
        return (3, str(v))
    return (4, str(v))


def _cell_equal(a, b, rel=1e-6, abs_=1e-7) -> bool:
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    if b is None:
        return False
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return str(a) == str(b)


def _rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(None if (x is pd.NaT or (not isinstance(x, (list, tuple, str)) and pd.isna(x)
                                                   and not isinstance(x, float))) else x for x in rec))
    return out


def assert_same(spark_df, sql: str, data_dir: str, max_report: int = 5) -> None:
    """Spark rows equal DuckDB rows as multisets, floats to 1e-6 relative."""
    cols = spark_df.columns
    left = [tuple(r[c] for c in cols) for r in spark_df.collect()]
    con = duck(data_dir)
    right_df = con.execute(sql).df()
    missing = [c for c in cols if c not in right_df.columns]
    assert not missing, f"reference SQL lacks columns {missing}"
    right = [tuple(None if (isinstance(x, float) and math.isnan(x) and False) else x for x in r)
             for r in _rows(right_df, cols)]
    right = [tuple(_py(x) for x in r) for r in right]
    left = [tuple(_py(x) for x in r) for r in left]
    assert len(left) == len(right), f"row count {len(left)} != reference {len(right)}"
    ls = sorted(left, key=lambda r: [_norm(x) for x in r])
    rs = sorted(right, key=lambda r: [_norm(x) for x in r])
    bad = []
    for a, b in zip(ls, rs):
        if not all(_cell_equal(x, y) for x, y in zip(a, b)):
            bad.append((a, b))
    assert not bad, f"{len(bad)} rows differ, e.g. " + "; ".join(f"{a} vs {b}" for a, b in bad[:max_report])


def _py(x):
    if x is None:
        return None
    if isinstance(x, datetime.date) and not isinstance(x, datetime.datetime):
        return datetime.datetime(x.year, x.month, x.day)
    if isinstance(x, pd.Timestamp):
        return x.to_pydatetime().replace(tzinfo=None)
    if hasattr(x, "item") and not isinstance(x, (list, tuple)):
        try:
            return x.item()
        except (ValueError, AttributeError):
            return x
    if isinstance(x, float) and math.isnan(x):
        return float("nan")
    return x
