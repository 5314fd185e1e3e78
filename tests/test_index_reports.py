"""Jobs derived from the index: properties that tie them back to it."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from stressline import config
from stressline.operators import backtest, composite, report, scoring
from stressline.plans.monitor import Monitor, coverage_check
from stressline.sources.tables import Inputs

from helpers import assert_frames_close


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def m(request, spark, data_root):
    return Monitor(Inputs(spark, f"{data_root}/{request.param}"))


def test_approx_quantiles_within_rank_error(m):
    exact = scoring.series_quantiles(m.feature_panel).toPandas().set_index(["basket_id", "component"])
    approx = scoring.approx_series_quantiles(m.feature_panel).toPandas().set_index(["basket_id", "component"])
    panel = m.feature_panel.toPandas().dropna(subset=["value"])
    assert set(exact.index) == set(approx.index)
    for (bid, comp), g in panel.groupby(["basket_id", "component"]):
        v = np.sort(g["value"].to_numpy())
        n = len(v)
        assert approx.loc[(bid, comp), "n"] == n
        for q, col in ((0.05, "q_low"), (0.95, "q_high")):
            got = approx.loc[(bid, comp), col]
            ranks = np.nonzero(v == got)[0] + 1
            assert len(ranks) and min(abs(ranks - q * n)) <= 0.001 * n + 1


def test_threshold_sweep_equals_single_runs(m):
    sweep = backtest.threshold_sweep(m.index, m.events).toPandas()
    for t in (50.0, 70.0, 90.0):
        one = m.signal_metrics(t).toPandas()
        got = sweep[sweep["threshold"] == t].drop(columns="threshold")
        assert_frames_close(got[one.columns], one, ["basket_id"], rel=1e-12)


def test_contributions_add_up_to_index(m):
    c = composite.component_contribution(m.index, m.scores, m.inputs.component_weights).toPandas()
    idx = m.index.toPandas().set_index(["basket_id", "week"])["index"]
    sums = c.groupby(["basket_id", "week"])["contribution"].sum()
    shares = c.groupby(["basket_id", "week"])["share"].sum()
    joined = pd.concat([sums, idx.reindex(sums.index)], axis=1)
    assert np.allclose(joined.iloc[:, 0], joined.iloc[:, 1], rtol=1e-9, atol=1e-9) or (shares == 0).any()


def test_regime_transitions_and_counts(m):
    idx = m.index.toPandas().sort_values(["basket_id", "week"])
    rows = []
    for bid, g in idx.groupby("basket_id"):
        prev = None
        for r in g.itertuples():
            if prev is not None and prev.regime != r.regime:
                rows.append((bid, r.week, prev.regime, r.regime, prev.index, r.index))
            prev = r
    want = pd.DataFrame(rows, columns=["basket_id", "week", "from_regime", "to_regime", "prev_index", "index"])
    assert_frames_close(composite.regime_transitions(m.index).toPandas(), want, ["basket_id", "week"], rel=0.0)
    counts = idx.groupby(["week", "regime"], as_index=False).agg(baskets=("basket_id", "size"), mean_index=("index", "mean"))
    assert_frames_close(composite.regime_counts(m.index).toPandas(), counts, ["week", "regime"], rel=1e-12)


def test_coverage_summary_and_explanation_agree(m):
    cov = coverage_check(m).toPandas().set_index("basket_id")
    idx = m.index.toPandas()
    n_weeks = idx.groupby("basket_id").size()
    for bid, r in cov.iterrows():
        assert r["n_weeks"] == n_weeks.get(bid, 0)
        assert (r["status"] == "ok") == (n_weeks.get(bid, 0) > 0)
    summ = m.summary.toPandas().set_index("basket_id")
    last = idx.sort_values("week").groupby("basket_id").last()
    assert set(summ.index) == set(last.index)
    for bid, r in summ.iterrows():
        assert r["asof"] == last.loc[bid, "week"] and r["index"] == last.loc[bid, "index"]
        assert set(dict(r["components"])) <= set(config.COMPONENT_LABELS.values())
    expl = m.explanation.toPandas().set_index("basket_id")
    assert set(expl.index) == set(summ.index)
    for bid, r in expl.iterrows():
        assert r["week"] == last.loc[bid, "week"]
        assert len(r["movers"]) <= 5
