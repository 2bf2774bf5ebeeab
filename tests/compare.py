"""Multiset comparison of a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

TABLES = ["sector_labels", "usage_labels", "energy_labels", "pollutant_labels", "demand_curves",
          "municipalities", "population_counts", "zone_membership", "emission_inventory",
          "station_readings", "forecast_readings", "load_records"]

SQL_DIR = Path(__file__).resolve().parents[1] / "daycarbon" / "jobs" / "sql"


def duckdb_result(folder: str, sql: str, **changed: str) -> pd.DataFrame:
    """Result of `sql` over the tables of a folder; `changed` maps a table to SQL that takes its place."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW raw_{t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS {changed.get(t, f'SELECT * FROM raw_{t}')}")
    return con.execute(sql).df()


def spark_result(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def _kind(a: pd.Series, b: pd.Series) -> str:
    def one(s):
        non_null = s.dropna()
        if non_null.empty:
            return "null"
        if pd.api.types.is_bool_dtype(s) or isinstance(non_null.iloc[0], (bool, np.bool_)):
            return "other"
        if pd.api.types.is_numeric_dtype(s) or isinstance(non_null.iloc[0], (int, float, np.number)):
            return "num"
        if pd.api.types.is_datetime64_any_dtype(s) or hasattr(non_null.iloc[0], "year"):
            return "time"
        return "other"
    kinds = {one(a), one(b)} - {"null"}
    return kinds.pop() if len(kinds) == 1 else ("other" if kinds else "other")


def _normalise(s: pd.Series, kind: str) -> pd.Series:
    if kind == "time":
        return pd.to_datetime(s.astype("object").where(s.notna(), None)).astype("datetime64[us]")
    if kind == "num":
        return pd.to_numeric(s.astype("object").where(s.notna(), np.nan), errors="coerce").astype("float64")
    return s.astype("object").where(s.notna(), None).map(lambda v: None if v is None else str(v))


def compare_frames(got: pd.DataFrame, expected: pd.DataFrame, rtol: float = 1e-6, atol: float = 1e-6) -> list[str]:
    """Differences between two results taken as multisets of rows (empty when they agree)."""
    cols = list(got.columns)
    if sorted(cols) != sorted(expected.columns):
        return [f"columns differ: {cols} vs {list(expected.columns)}"]
    if len(got) != len(expected):
        return [f"row count {len(got)} vs expected {len(expected)}"]
    g, e = got[cols].reset_index(drop=True), expected[cols].reset_index(drop=True)
    kinds = {c: _kind(g[c], e[c]) for c in cols}
    g = pd.DataFrame({c: _normalise(g[c], kinds[c]) for c in cols})
    e = pd.DataFrame({c: _normalise(e[c], kinds[c]) for c in cols})

    def sort_keys(df):
        keys = {}
        for c in cols:
            if kinds[c] == "num":
                keys[c] = df[c].fillna(-np.inf).astype("float32")
            elif kinds[c] == "time":
                keys[c] = df[c].fillna(pd.Timestamp.min)
            else:
                keys[c] = df[c].fillna("\u0000")
        order = [c for c in cols if kinds[c] != "num"] + [c for c in cols if kinds[c] == "num"]
        return pd.DataFrame(keys).sort_values(order, kind="mergesort").index

    g, e = g.loc[sort_keys(g)].reset_index(drop=True), e.loc[sort_keys(e)].reset_index(drop=True)
    bad = np.zeros(len(g), dtype=bool)
    for c in cols:
        if kinds[c] == "num":
            a, b = g[c].to_numpy(), e[c].to_numpy()
            same = np.isclose(a, b, rtol=rtol, atol=atol) | (np.isnan(a) & np.isnan(b))
        else:
            same = ((g[c] == e[c]) | (g[c].isna() & e[c].isna())).to_numpy()
        bad |= ~same
    problems = []
    for i in np.flatnonzero(bad)[:5]:
        problems.append(f"row differs: got {tuple(g.iloc[i])} expected {tuple(e.iloc[i])}")
    return problems


def compare(df, expected: pd.DataFrame) -> list[str]:
    """Compare a Spark DataFrame with an expected pandas result."""
    return compare_frames(spark_result(df), expected)
