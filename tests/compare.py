"""Helpers to compare a Spark result with a DuckDB statement of it."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

from salescope.plans import checking_sql

TABLES = ("purchase_feed", "customer_feed", "listener_events", "executor_events", "quality_rules",
          "field_specs", "lineitem", "orders", "customer", "nation", "region", "part", "supplier",
          "events")


def duckdb_frame(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).to_arrow_table().to_pandas(date_as_object=True)


def checked(name: str, data_dir: str) -> pd.DataFrame:
    return duckdb_frame(data_dir, checking_sql.statement(name))


def _norm(v):
    """Canonical value; NULL and NaN both become None, since pandas cannot
    tell them apart in float columns."""
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (float, np.floating)):
        return None if math.isnan(v) else float(v)
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        return (ts.tz_convert("UTC").tz_localize(None) if ts.tzinfo else ts).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _rows(pdf: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in rec) for rec in pdf.itertuples(index=False, name=None)]


def _sort_key(row):
    return tuple("\x00" if v is None else (f"{float(v):.4f}" if isinstance(v, (float, int))
                                            and not isinstance(v, bool) else str(v))
                 for v in row)


def assert_same(spark_df, expected: pd.DataFrame, ordered: bool = False,
                rel: float = 1e-9, abs_tol: float = 1e-6) -> None:
    """Same columns and, up to float tolerance, the same rows (as a bag
    unless ``ordered``)."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns),
                                                         list(expected.columns))
    a, b = _rows(got), _rows(expected)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    if not ordered:
        a, b = sorted(a, key=_sort_key), sorted(b, key=_sort_key)
    for i, (ra, rb) in enumerate(zip(a, b)):
        for j, (x, y) in enumerate(zip(ra, rb)):
            if isinstance(x, float) and isinstance(y, (float, int)) and not isinstance(y, bool):
                assert math.isclose(x, float(y), rel_tol=rel, abs_tol=abs_tol), \
                    (i, got.columns[j], ra, rb)
            elif isinstance(y, float) and isinstance(x, int) and not isinstance(x, bool):
                assert math.isclose(float(x), y, rel_tol=rel, abs_tol=abs_tol), \
                    (i, got.columns[j], ra, rb)
            else:
                assert x == y, (i, got.columns[j], ra, rb)
