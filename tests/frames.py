"""Helpers for comparing Spark results with DuckDB results."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("target_classes", "train_metadata", "test_metadata", "train_observations", "test_observations")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(sf: str) -> str:
    return os.path.join(data_root(), sf)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def duck_frame(con: duckdb.DuckDBPyConnection, sql: str) -> pd.DataFrame:
    """Run SQL in DuckDB and return plain Python values (lists stay lists)."""
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return pd.DataFrame(cur.fetchall(), columns=names, dtype=object)


def to_pandas(df) -> pd.DataFrame:
    return pd.DataFrame([r.asDict(recursive=True) for r in df.collect()], columns=df.columns, dtype=object)


def _same(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_same(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_frames_match(got: pd.DataFrame, want: pd.DataFrame, keys: list[str] | None = None,
                        rel: float = 1e-9, abs_: float = 1e-9) -> None:
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    order = keys or list(got.columns)

    def norm(df: pd.DataFrame) -> pd.DataFrame:
        tmp = df.copy()
        sort_cols = []
        for c in order:
            tmp[f"__s_{c}"] = tmp[c].map(lambda v: (1, 0) if v is None or (isinstance(v, float) and math.isnan(v))
                                         else (0, v if not isinstance(v, (list, dict)) else str(v)))
            sort_cols.append(f"__s_{c}")
        return tmp.sort_values(sort_cols, kind="mergesort").drop(columns=sort_cols).reset_index(drop=True)

    g, w = norm(got), norm(want)
    for c in got.columns:
        for i, (a, b) in enumerate(zip(g[c].tolist(), w[c].tolist())):
            assert _same(a, b, rel, abs_), f"column {c} row {i}: {a!r} != {b!r}"
