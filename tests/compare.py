"""Compare a Spark result with a DuckDB reference result, ignoring row order."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ["venue_weeks", "venue_week_updates", "holdout_scores", "forecast_scores"]


def duckdb_result(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return pd.Timestamp(v).tz_localize(None) if getattr(v, "tzinfo", None) else pd.Timestamp(v)
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(x) if not isinstance(x, (int, float)) else x) for x in r))


def _close(a, b, rel=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same(spark_df, duck_df: pd.DataFrame, ordered: bool = False, rel: float = 1e-9) -> None:
    left = spark_df.toPandas()
    assert list(left.columns) == list(duck_df.columns), (list(left.columns), list(duck_df.columns))
    assert len(left) == len(duck_df), (len(left), len(duck_df))
    if ordered:
        a = [tuple(_norm(v) for v in r) for r in left.itertuples(index=False, name=None)]
        b = [tuple(_norm(v) for v in r) for r in duck_df.itertuples(index=False, name=None)]
    else:
        a, b = _rows(left), _rows(duck_df)
    for i, (x, y) in enumerate(zip(a, b)):
        assert _close(x, y, rel), f"row {i}: {x} != {y}"
