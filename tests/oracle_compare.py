"""Compare Spark results with DuckDB oracle queries as multisets of rows."""

from __future__ import annotations

import math
import os
from datetime import date

import duckdb
import numpy as np
import pandas as pd

TABLES = ["dump_lines", "state_lines", "link_graph", "pages", "orders", "lineitem"]


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(sf_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, (list, tuple, np.ndarray)):
        return "\x1f".join(str(x) for x in list(v)) + "\x1e[]"
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    if isinstance(v, date):
        return pd.Timestamp(v)
    return v


def frames_equal(got: pd.DataFrame, want: pd.DataFrame, rel: float = 1e-9) -> str | None:
    """None if equal as multisets (floats within ``rel``), else a message."""
    if list(got.columns) != list(want.columns):
        return f"columns {list(got.columns)} != {list(want.columns)}"
    if len(got) != len(want):
        return f"rows {len(got)} != {len(want)}"
    g = got.map(_norm) if hasattr(got, "map") else got.applymap(_norm)
    w = want.map(_norm) if hasattr(want, "map") else want.applymap(_norm)
    floats = [c for c in g.columns if any(isinstance(x, float) for x in list(g[c]) + list(w[c]))]
    keys = [c for c in g.columns if c not in floats]
    gs = g.iloc[_order(g, keys, floats)].reset_index(drop=True)
    ws = w.iloc[_order(w, keys, floats)].reset_index(drop=True)
    for c in g.columns:
        for i, (a, b) in enumerate(zip(gs[c], ws[c])):
            a, b = _norm(a), _norm(b)
            if a is None and b is None:
                continue
            if c in floats and a is not None and b is not None:
                if not math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-12):
                    return f"{c} row {i}: {a!r} != {b!r}"
            elif a != b and not (isinstance(a, float) or isinstance(b, float)):
                return f"{c} row {i}: {a!r} != {b!r}"
            elif a != b:
                return f"{c} row {i}: {a!r} != {b!r}"
    return None


def _order(df: pd.DataFrame, keys: list[str], floats: list[str]):
    def key(i):
        row = [_norm(x) for x in df.iloc[i]]
        vals = dict(zip(df.columns, row))
        return tuple((vals[c] is None, repr(vals[c])) for c in keys) + tuple(
            (vals[c] is None, round(float(vals[c]), 6) if vals[c] is not None else 0.0) for c in floats
        )
    return sorted(range(len(df)), key=key)
