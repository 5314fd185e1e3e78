"""Basket definition checks and last trading dates against pandas."""

import pandas as pd
import pytest

from stressline.plans import jobs
from stressline.plans.monitor import Monitor
from stressline.sources.tables import Inputs

from helpers import assert_frames_close


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_config_check_and_last_dates(spark, data_root, table_set):
    folder = f"{data_root}/{table_set}"
    m = Monitor(Inputs(spark, folder))
    b = m.inputs.baskets.toPandas()
    panel = m.close_panel.toPandas()
    priced = set(panel["ticker"])
    b["clean"] = b["ticker"].str.strip(" ").str.upper()
    rows = set()
    for bid, g in b.groupby("basket_id"):
        for t, n in g["clean"].value_counts().items():
            if n > 1:
                rows.add((bid, "repeated_ticker", t))
        for raw, c in zip(g["ticker"], g["clean"]):
            if raw != c:
                rows.add((bid, "ticker_needs_cleaning", raw))
        for r in g["role"]:
            if r not in ("member", "benchmark", "context"):
                rows.add((bid, "unknown_role", r))
        if not (g["role"] == "benchmark").any():
            rows.add((bid, "no_benchmark", None))
        for t in g[g["role"] == "member"]["clean"]:
            if t not in priced:
                rows.add((bid, "unpriced_member", t))
    want = pd.DataFrame(sorted(rows, key=str), columns=["basket_id", "issue", "detail"])
    got = jobs.basket_config_check(spark, folder).toPandas()
    assert_frames_close(got.fillna("~"), want.fillna("~"), ["basket_id", "issue", "detail"])

    t = panel.dropna(subset=["close"]).groupby("ticker")["date"].max()
    ret = m.returns.select("basket_id", "date", "close").toPandas().dropna(subset=["close"])
    bk = ret.groupby("basket_id")["date"].max()
    want = pd.concat(
        [
            pd.DataFrame({"scope": "ticker", "id": t.index, "last_date": t.values}),
            pd.DataFrame({"scope": "basket", "id": bk.index, "last_date": bk.values}),
        ],
        ignore_index=True,
    )
    got = jobs.last_trading_date(spark, folder).toPandas()
    assert_frames_close(got, want, ["scope", "id"])
