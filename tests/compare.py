"""Row-for-row comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

STORE_TABLES = ("collections", "run_configs", "log_files", "epoch_logs", "benchmark_rows")


def duck_store(store_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the store tables as views."""
    con = duckdb.connect()
    for name in STORE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{store_dir}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9) if abs(v) < 1e6 else float(f"{v:.12g}")
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in frame[columns].itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def differences(spark_df, expected: pd.DataFrame, limit: int = 5) -> list[str]:
    """Human-readable differences between a Spark DataFrame and expected rows."""
    got = spark_df.toPandas()
    problems = []
    if list(got.columns) != list(expected.columns):
        problems.append(f"columns differ: {list(got.columns)} vs {list(expected.columns)}")
        common = [c for c in got.columns if c in expected.columns]
    else:
        common = list(got.columns)
    a, b = rows_of(got, common), rows_of(expected, common)
    if len(a) != len(b):
        problems.append(f"row count {len(a)} vs {len(b)}")
    from collections import Counter

    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    if only_a or only_b:
        problems.append(f"only in spark: {only_a}")
        problems.append(f"only in reference: {only_b}")
    return problems
