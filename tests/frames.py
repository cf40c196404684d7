"""Comparing Spark results with DuckDB reference SQL as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

SOURCE_TABLES = ("raw_snapshots", "series_registry", "reporters", "metric_catalog",
                 "search_terms")


def data_dir(scale: str) -> str:
    """The folder of one scale factor under TEST_DATA_DIR (which must be set)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SOURCE_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (float, np.floating)):
        if math.isnan(v):
            return None
        return float(f"{float(v):.{digits}g}")
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((str(k), _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple, np.ndarray)):
        items = list(v)
        if items and all(isinstance(i, tuple) and len(i) == 2 for i in items):
            return tuple(sorted((str(k), _norm(x, digits)) for k, x in items))
        return tuple(_norm(i, digits) for i in items)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalise(rows, digits: int = 17) -> list[tuple]:
    return sorted((tuple(_norm(v, digits) for v in row) for row in rows), key=repr)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def differences(df, sql: str, folder: str, limit: int = 5) -> str | None:
    """None when ``df`` equals the reference SQL's rows; otherwise a short report.

    Rows are compared as multisets. Doubles match within a relative 1e-9, since sums of
    doubles depend on the order in which partitions are combined.
    """
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(sql, folder)
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        return f"columns differ: {s_cols} vs {d_cols}"
    if len(s_rows) != len(d_rows):
        return f"rows {len(s_rows)} vs {len(d_rows)}"
    # Sort on a coarse rendering so that nearly equal doubles line up, then compare closely.
    def keyed(rows):
        pairs = ((tuple(_norm(v, 8) for v in row), tuple(_norm(v, 17) for v in row))
                 for row in rows)
        return sorted(pairs, key=lambda p: repr(p[0]))

    order = [keyed(s_rows), keyed(d_rows)]
    a = [full for _, full in order[0]]
    b = [full for _, full in order[1]]
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y)]
    if not bad:
        return None
    return f"{len(bad)} rows differ, e.g. spark/reference: {bad[:limit]}"
