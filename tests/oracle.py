"""Comparison of a Spark result with the same result stated in DuckDB SQL."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("offer_catalog", "customer_profile", "offer_events")


def duck(data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _cell(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        return str(v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v)
    if isinstance(v, (int, float, np.integer, np.floating)):
        return float(v)
    return str(v)


def rows(df: pd.DataFrame):
    df = df.astype(object).where(pd.notna(df), None)
    return sorted((tuple(_cell(x) for x in r) for r in df.itertuples(index=False)), key=repr)


def same_rows(got: pd.DataFrame, expected: pd.DataFrame, rel=1e-9) -> tuple[bool, str]:
    if list(got.columns) != list(expected.columns):
        return False, f"columns {list(got.columns)} != {list(expected.columns)}"
    a, b = rows(got), rows(expected)
    if len(a) != len(b):
        return False, f"{len(a)} rows != {len(b)} rows"
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                if not math.isclose(u, v, rel_tol=rel, abs_tol=1e-9):
                    return False, f"{x} != {y}"
            elif u != v:
                return False, f"{x} != {y}"
    return True, ""
