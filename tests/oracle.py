"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
import posixpath

import duckdb
import pandas as pd

TABLES = (
    "feed_australia", "feed_europe", "feed_usa", "fx_rates", "lead_times", "moqs",
    "inventory_positions", "demand_forecasts",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str) -> str:
    return posixpath.join(data_root(), name)


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = posixpath.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v + 0.0
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            return v
    if type(v).__name__ == "Decimal":
        return float(v)
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_norm(v) for v in r) for r in df.astype(object).itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
        except (TypeError, ValueError):
            return False
    return a == b


def spark_rows(sdf) -> pd.DataFrame:
    return sdf.toPandas()


def assert_same_rows(sdf, sql: str, base_dir: str, rel: float = 1e-9, ordered: bool = False) -> None:
    """Spark rows equal DuckDB rows (as multisets, unless ``ordered``), floats to ``rel``."""
    left = spark_rows(sdf)
    right = duck(base_dir).execute(sql).df()
    assert list(left.columns) == list(right.columns), (list(left.columns), list(right.columns))
    assert len(left) == len(right), (len(left), len(right))
    if ordered:
        lrows = [tuple(_norm(v) for v in r) for r in left.astype(object).itertuples(index=False, name=None)]
        rrows = [tuple(_norm(v) for v in r) for r in right.astype(object).itertuples(index=False, name=None)]
    else:
        lrows, rrows = _rows(left), _rows(right)
    bad = [(a, b) for a, b in zip(lrows, rrows)
           if len(a) != len(b) or not all(_close(x, y, rel) for x, y in zip(a, b))]
    assert not bad, f"{len(bad)} differing rows, first: {bad[:3]}"
