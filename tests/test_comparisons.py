"""Settings and reduced baskets give what separate runs would."""

from pyspark.sql import functions as F

from stressline.plans import comparisons, jobs
from stressline.plans.comparisons import SETTINGS, Setting
from stressline.plans.monitor import Monitor, Params
from stressline.sources.tables import Inputs

from helpers import assert_frames_close

KEYS = ["basket_id", "week"]


def test_every_setting_equals_a_run_of_its_own(spark, data_root):
    inputs = Inputs(spark, f"{data_root}/odd")
    chosen = {name: SETTINGS[name] for name in ("filings_8",)} | {"both": Setting(Params(score_window=52), equal_weights=True)}
    got = comparisons.settings_comparison(Monitor(inputs), chosen).toPandas()
    even = inputs.with_table("component_weights", inputs.component_weights.withColumn("weight", F.lit(1.0)))
    runs = {
        "filings_8": Monitor(inputs, Params(filings_per_ticker=8)),
        "both": Monitor(even, Params(score_window=52)),
    }
    usual = Monitor(inputs).index.toPandas().set_index(KEYS)["index"]
    for name, run in runs.items():
        rows = got[got["setting"] == name].drop(columns="setting")
        assert len(rows) > 100
        assert_frames_close(rows[[*KEYS, "index", "regime"]], run.index.select(*KEYS, "index", "regime").toPandas(), KEYS)
        shift = rows.set_index(KEYS)["index"] - usual.reindex(rows.set_index(KEYS).index)
        assert ((shift - rows.set_index(KEYS)["shift"]).abs().fillna(0) < 1e-9).all()
        assert (shift.isna() == rows.set_index(KEYS)["shift"].isna()).all()


def test_unchanged_settings_do_not_shift(spark, data_root):
    got = jobs.settings_comparison(spark, f"{data_root}/sf0.001", {"default": Setting()}).toPandas()
    assert len(got) > 0 and (got["shift"] == 0).all()


def test_influence_equals_runs_without_the_ticker(spark, data_root):
    inputs = Inputs(spark, f"{data_root}/odd")
    got = jobs.member_influence(spark, f"{data_root}/odd").toPandas()
    members = jobs.available_members(spark, f"{data_root}/odd").toPandas()
    latest = Monitor(inputs).index.toPandas().sort_values("week").groupby("basket_id").last()
    assert set(map(tuple, got[["basket_id", "ticker"]].values)) == {(b, t) for b, t in members[["basket_id", "ticker"]].values if b in latest.index}
    assert (got["index"] == got["basket_id"].map(latest["index"])).all()
    for ticker in (min(got["ticker"]), max(got["ticker"])):
        entries = inputs.baskets.filter(F.upper(F.trim("ticker")) != ticker)
        without = Monitor(inputs.with_table("baskets", entries)).index.toPandas().set_index(KEYS)["index"]
        for row in got[got["ticker"] == ticker].itertuples():
            want = without.get((row.basket_id, row.week))
            if want is None:
                assert row.index_without != row.index_without and row.influence != row.influence
            else:
                assert abs(row.index_without - want) < 1e-9 and abs(row.influence - (row[4] - want)) < 1e-9
