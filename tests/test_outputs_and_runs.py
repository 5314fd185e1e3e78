"""Report files round-trip, curated tables are reused or rebuilt, stopped runs resume."""

import datetime
import glob
import os
import shutil
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from stressline.operators import report
from stressline.plans import jobs, outputs
from stressline.plans.monitor import Monitor, Params
from stressline.sources.store import TableStore
from stressline.sources.tables import Inputs

from helpers import assert_frames_close


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def test_csv_and_json_round_trip(spark, folder):
    m = Monitor(Inputs(spark, folder))
    out = tempfile.mkdtemp(prefix="report-")
    table = report.timeseries_table(m.index, m.scores)
    back = outputs.write_timeseries_csv(table, f"{out}/csv").toPandas()
    assert_frames_close(back, table.toPandas(), ["basket_id", "week"], rel=0.0)
    hist = outputs.write_history_json(m.index, f"{out}/history").toPandas()
    want = m.index.toPandas()
    want["week"] = want["week"].map(lambda d: d.isoformat())
    assert_frames_close(hist, want[["basket_id", "week", "index", "band_lower", "band_upper"]], ["basket_id", "week"], rel=0.0)
    lines = open(next(__import__("glob").iglob(f"{out}/history/part-*.json"))).read().splitlines()
    assert all('"band_lower"' in ln and '"week"' in ln for ln in lines if ln)


def test_curated_refresh_reuses_then_rebuilds(spark, folder):
    root = tempfile.mkdtemp(prefix="curated-")
    first = jobs.curated_refresh(spark, folder, refresh=False, root=root).toPandas()
    again = jobs.curated_refresh(spark, folder, refresh=False, root=root).toPandas()
    forced = jobs.curated_refresh(spark, folder, refresh=True, root=root).toPandas()
    assert set(first["action"]) == {"written"}
    assert set(again["action"]) == {"reused"}
    assert set(forced["action"]) == {"written"}
    assert list(first["rows"]) == list(again["rows"]) == list(forced["rows"])
    # An uncommitted (half-written) version is never read.
    store = TableStore(spark, root)
    committed = store.current_version("prices")
    spark.range(3).write.parquet(f"{root}/prices/v99999999999999999999-partial")
    assert store.current_version("prices") == committed


def test_resumed_run_reuses_stages_until_inputs_change(spark, data_root):
    folder, root = tempfile.mkdtemp(prefix="inputs-"), tempfile.mkdtemp(prefix="resume-")
    shutil.copytree(f"{data_root}/sf0.001", folder, dirs_exist_ok=True)
    first = jobs.resumable_weekly_run(spark, folder, root=root).toPandas()
    assert len(first) > 0
    assert_frames_close(first, jobs.stress_index(spark, folder).toPandas(), ["basket_id", "week"], rel=1e-12)
    [run] = glob.glob(f"{root}/*")
    versions = sorted(glob.glob(f"{run}/*/v*"))
    jobs.resumable_weekly_run(spark, folder, root=root)
    assert sorted(glob.glob(f"{run}/*/v*")) == versions
    # The same folder with other bars starts a run of its own.
    bars = spark.read.parquet(f"{data_root}/sf0.001/price_bars.parquet")
    middle = bars.select(F.percentile_approx(F.unix_date("trade_date"), 0.8)).first()[0]
    bars.where(F.unix_date("trade_date") < middle).coalesce(1).write.parquet(f"{root}-bars")
    os.chmod(f"{folder}/price_bars.parquet", 0o644)
    shutil.copyfile(glob.glob(f"{root}-bars/part-*.parquet")[0], f"{folder}/price_bars.parquet")
    second = jobs.resumable_weekly_run(spark, folder, root=root).toPandas()
    assert not second["band_lower"].equals(first["band_lower"])


def test_settings_and_report_date(spark, data_root):
    folder = f"{data_root}/sf0.001"
    usual = jobs.component_scores(spark, folder).toPandas()
    short = jobs.component_scores(spark, folder, Params(score_window=30)).toPandas()
    assert usual["score"].mean() != short["score"].mean()
    scored = usual.dropna()["week"].sort_values()
    asof = str(scored.iloc[-len(scored) // 10])[:10]
    report_rows = jobs.weekly_report_run(spark, folder, asof=asof).toPandas()
    dated = report_rows[report_rows["status"] == "ok"]["asof"].dropna()
    assert len(dated) and max(str(d)[:10] for d in dated) <= asof < str(scored.max())[:10]


def test_csv_keeps_blanks_and_line_breaks(spark):
    names = [" b1", "b2 ", "b\n3", 'b"4', "b,5"]
    columns = [c.split()[0] for c in outputs.TIMESERIES_SCHEMA.split(", ")]
    rows = [(n, datetime.date(2024, 1, 5), *([0.1] * (len(columns) - 3)), None) for n in names]
    table = spark.createDataFrame(rows, outputs.TIMESERIES_SCHEMA)
    back = outputs.write_timeseries_csv(table, tempfile.mkdtemp(prefix="csv-") + "/table")
    assert sorted(map(tuple, back.collect())) == sorted(rows)


def test_late_data_restatement_matches_two_runs(spark, folder):
    from pyspark.sql import functions as F

    inputs = Inputs(spark, folder)
    cutoff = jobs.LATE_CUTOFF
    a = Monitor(inputs.with_table("price_bars", inputs.price_bars.filter(F.col("loaded_at") <= F.lit(cutoff).cast("timestamp")))).index.toPandas()
    b = Monitor(inputs).index.toPandas()
    j = a.merge(b, on=["basket_id", "week"], how="outer", suffixes=("_before", "_after"))
    diff = j[j["index_before"].isna() | j["index_after"].isna() | ((j["index_before"] - j["index_after"]).abs() > 1e-9)]
    want = diff[["basket_id", "week", "index_before", "index_after"]]
    got = jobs.late_data_restatement(spark, folder).toPandas()
    assert_frames_close(got, want, ["basket_id", "week"], rel=1e-12)


def test_report_of_a_past_date_holds_only_its_weeks(spark, data_root):
    folder, asof = f"{data_root}/odd", "2026-06-26"
    got = jobs.asof_report_run(spark, folder, asof).toPandas().set_index("basket_id")
    m = Monitor(Inputs(spark, folder))
    until = F.col("week") <= F.lit(asof).cast("date")
    index, scores = m.index.filter(until), m.scores.filter(until)
    kept = index.toPandas().sort_values("week")
    latest = kept.groupby("basket_id").last()
    assert sorted(got.index) == sorted(latest.index) and len(got) > 0
    assert (got["n_weeks"] == kept.groupby("basket_id").size().reindex(got.index)).all()
    movers = report.top_movers(report.delta_sigma(scores)).filter("rank = 1").toPandas().set_index("basket_id")["name"]
    rules = {
        "containment": report.containment(index, scores).toPandas().set_index(["basket_id", "week"])["fires"],
        "callout": report.sector_callout(index, scores).toPandas().set_index(["basket_id", "week"])["fires"],
        "triggers": report.stress_triggers(index, scores).toPandas().set_index(["basket_id", "week"])["triggers"],
    }
    for basket, row in got.iterrows():
        assert (row["week"], row["index"], row["regime"]) == tuple(latest.loc[basket, ["week", "index", "regime"]])
        assert row["top_mover"] == movers.get(basket)
        assert all(list(row[k]) == list(v[basket, row["week"]]) if k == "triggers" else row[k] == v[basket, row["week"]] for k, v in rules.items())
