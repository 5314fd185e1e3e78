"""A direct pandas/numpy model of the monitor, one basket at a time.

Written from the definitions of each step, with loops where that is the
plainest statement, so the Spark jobs can be checked against it on small
tables.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd


def universe(baskets: pd.DataFrame) -> pd.DataFrame:
    b = baskets.assign(ticker=baskets["ticker"].str.strip(" ").str.upper())
    b = b.sort_values(["basket_id", "list_pos"])
    first = b.groupby(["basket_id", "ticker"], as_index=False).first()[["basket_id", "ticker", "role", "list_pos"]]
    return first.rename(columns={"list_pos": "first_pos"})


def basket_frames(basket_universe: pd.DataFrame, closes: pd.DataFrame):
    """Per basket: (wide close panel on its calendar, roles, benchmark)."""
    priced = set(closes["ticker"])
    out = {}
    for bid, u in basket_universe.groupby("basket_id"):
        loaded = u[u["ticker"].isin(priced)]
        if loaded.empty:
            continue
        c = closes[closes["ticker"].isin(loaded["ticker"])]
        wide = c.pivot(index="date", columns="ticker", values="close").sort_index()
        bench = u[u["role"] == "benchmark"].sort_values("first_pos")["ticker"].tolist()
        out[bid] = (wide, dict(zip(loaded["ticker"], loaded["role"])), bench[0] if bench else None)
    return out


def simple_returns(wide: pd.DataFrame) -> pd.DataFrame:
    prev = wide.shift(1)
    r = wide / prev.where(prev != 0) - 1
    return r.where(np.isfinite(r))


def market(wide, roles, bench):
    members = [t for t, r in roles.items() if r == "member"]
    if not members:
        return None
    r = simple_returns(wide)
    member_ret = r[members].mean(axis=1, skipna=True)
    member_price = wide[members].mean(axis=1, skipna=True)
    ret_dates = r.notna().any(axis=1)
    if bench is not None and bench in wide.columns:
        bench_ret = r[bench]
    else:
        bench_ret = r.mean(axis=1, skipna=True)
    p = member_price.ffill()
    mom = p / p.shift(21).where(p.shift(21) != 0) - 1
    acc = mom - mom.shift(21)
    x = member_ret[ret_dates]
    vol = x.rolling(21, min_periods=21).std() * math.sqrt(252)
    vov = vol.rolling(21, min_periods=21).std()
    d = (member_ret - bench_ret)[ret_dates]
    rs = d.rolling(21, min_periods=21).sum()
    out = pd.DataFrame(
        {
            "ai_relative_strength": rs.reindex(wide.index),
            "ai_price_acceleration": acc,
            "ai_volatility": vol.reindex(wide.index),
            "ai_vol_of_vol": vov.reindex(wide.index),
            "ai_returns": member_ret,
            "bench_returns": bench_ret.where(ret_dates),
        }
    )
    return out


def divergence(wide, roles, n=63):
    members = [t for t, r in roles.items() if r == "member"]
    if not members:
        return None
    r = simple_returns(wide)[members]
    dates = r.notna().any(axis=1)
    r = r[dates]
    disp = r.std(axis=1, ddof=1)
    crowd = []
    values = r.to_numpy()
    for i in range(len(r)):
        if i + 1 < n:
            frame = None
        else:
            frame = values[i + 1 - n : i + 1]
        cols = []
        for b in range(len(members)):
            cells = []
            for a in range(len(members)):
                c = _corr(frame, a, b) if frame is not None else None
                if c is not None:
                    cells.append(c)
            if cells:
                cols.append(sum(cells) / len(cells))
        crowd.append(sum(cols) / len(cols) if cols else None)
    return pd.DataFrame({"ai_dispersion": disp, "ai_crowding_corr": crowd}, index=r.index)


def _corr(frame, a, b):
    x, y = frame[:, a], frame[:, b]
    if np.isnan(x).any() or np.isnan(y).any():
        return None
    if x.std(ddof=1) == 0 or y.std(ddof=1) == 0:
        return None
    return float(np.corrcoef(x, y)[0, 1])


def robust_z(values: list[float | None], window: int = 104) -> list[float | None]:
    out = []
    need = max(10, window // 4)
    for i, cur in enumerate(values):
        frame = [v for v in values[max(0, i - window + 1) : i + 1] if v is not None]
        if len(frame) < need:
            out.append(None)
            continue
        m = float(np.median(frame))
        mad = float(np.median([abs(v - m) for v in frame]))
        scale = 1.4826 * mad if mad > 0 else float(np.std(frame))
        if scale == 0:
            out.append(0.0)
        elif cur is None:
            out.append(None)
        else:
            out.append((cur - m) / scale)
    return out


def logistic(z):
    if z is None:
        return None
    c = min(max(z, -20.0), 20.0)
    return 100.0 / (1.0 + math.exp(-c))


def score_series(values: list[float | None], window=104, lo=0.05, hi=0.95) -> list[float | None]:
    present = [v for v in values if v is not None]
    if present:
        ql, qh = np.quantile(present, [lo, hi])
        clipped = [None if v is None else min(max(v, ql), qh) for v in values]
    else:
        clipped = values
    return [logistic(z) for z in robust_z(clipped, window)]
