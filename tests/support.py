"""Helpers shared by the tests: table views for DuckDB and frame comparison."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ("order_lines", "invoice_store", "price_store", "customer_requests")


def data_root(sf: str) -> str:
    """Folder of one scale of the test tables; TEST_DATA_DIR must be set."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def spark_frame(df) -> pd.DataFrame:
    return df.toPandas()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    return v


def assert_frames_equal(got: pd.DataFrame, want: pd.DataFrame, key, rel=1e-9, abs_tol=1e-6):
    """Same columns, same rows (matched on ``key``), numbers within tolerance."""
    key = list(key)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    if key:
        assert not got.duplicated(key).any(), "duplicate keys in result"
        g = got.sort_values(key, na_position="first").reset_index(drop=True)
        w = want.sort_values(key, na_position="first").reset_index(drop=True)
    else:
        g = got.sort_values(list(got.columns), na_position="first").reset_index(drop=True)
        w = want.sort_values(list(want.columns), na_position="first").reset_index(drop=True)
    bad = []
    for col in got.columns:
        for i, (a, b) in enumerate(zip(g[col].tolist(), w[col].tolist())):
            a, b = _norm(a), _norm(b)
            if isinstance(a, dt.date) and isinstance(b, dt.date):
                a = a.date() if isinstance(a, dt.datetime) and not isinstance(b, dt.datetime) else a
                b = b.date() if isinstance(b, dt.datetime) and not isinstance(a, dt.datetime) else b
            if a is None or b is None:
                ok = a is None and b is None
            elif isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
                if math.isinf(a) or math.isinf(b):
                    ok = a == b
                else:
                    ok = math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
            else:
                ok = a == b
            if not ok:
                bad.append((col, i, a, b, {k: g[k][i] for k in key}))
                if len(bad) > 10:
                    break
    assert not bad, bad[:10]
