"""Comparison of Spark results with DuckDB results over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "client_accounts", "inspections", "inspection_updates", "geo_distribution",
    "road_assistance_landing", "rentals_landing", "file_manifest", "expected_submissions",
    "delivery_files",
]


def tables_dir(scale: str) -> str:
    """The folder of test tables at one scale."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_for(directory: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(directory, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, decimal.Decimal):
        return (2, format(v.normalize(), "f") if v == v else "nan")
    if isinstance(v, float):
        if math.isnan(v):
            return (3, "nan")
        return (2, format(decimal.Decimal(repr(round(v, 9))).normalize(), "f"))
    if isinstance(v, int):
        return (2, str(v))
    if isinstance(v, dt.datetime):
        return (4, v.isoformat())
    if isinstance(v, dt.date):
        return (4, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (5, tuple(_norm(x) for x in v))
    return (6, str(v))


def normalized_rows(rows) -> list:
    return [tuple(_norm(v) for v in r) for r in rows]


def assert_same_rows(spark_df, con, sql: str, ordered: bool = False):
    """Spark result equals the SQL result: same column names, same rows (and order if asked)."""
    got = spark_df.collect()
    cur = con.execute(sql)
    want_cols = [d[0] for d in cur.description]
    want = cur.fetchall()
    assert spark_df.columns == want_cols, (spark_df.columns, want_cols)
    g = normalized_rows(got)
    w = normalized_rows(want)
    if not ordered:
        g, w = sorted(g), sorted(w)
    assert len(g) == len(w), (len(g), len(w))
    for a, b in zip(g, w):
        assert a == b, (a, b)
