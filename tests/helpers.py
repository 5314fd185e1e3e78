"""Comparison helpers shared by the tests."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = (
    "price_bars",
    "price_payloads",
    "baskets",
    "component_weights",
    "lexicon_terms",
    "macro_payloads",
    "directory_payloads",
    "filing_index_payloads",
    "filing_documents",
)


def duckdb_query(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def normalize(df: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            s = out[c]
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]")
        elif out[c].dtype == object and len(out[c].dropna()) and hasattr(out[c].dropna().iloc[0], "year"):
            out[c] = pd.to_datetime(out[c]).astype("datetime64[us]")
    return out.sort_values(keys).reset_index(drop=True)


def assert_frames_close(got: pd.DataFrame, want: pd.DataFrame, keys: list[str], rel: float = 1e-9) -> None:
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g = normalize(got, keys)
    w = normalize(want, keys)
    assert len(g) == len(w), f"row counts differ: {len(g)} vs {len(w)}"
    for c in g.columns:
        for i, (a, b) in enumerate(zip(g[c].tolist(), w[c].tolist())):
            if _missing(a) and _missing(b):
                continue
            if isinstance(a, float) or isinstance(b, float):
                assert not _missing(a) and not _missing(b), f"{c} row {i}: {a!r} vs {b!r} ({g.loc[i, keys].tolist()})"
                assert math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-12), f"{c} row {i}: {a!r} vs {b!r} ({g.loc[i, keys].tolist()})"
            else:
                assert a == b, f"{c} row {i}: {a!r} vs {b!r} ({g.loc[i, keys].tolist()})"


def _missing(v) -> bool:
    if v is None:
        return True
    try:
        return bool(pd.isna(v))
    except (TypeError, ValueError):
        return False
