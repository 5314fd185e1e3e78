"""Each run of the revision history equals a run over inputs cut to its day."""

import datetime

import pytest
from pyspark.sql import functions as F

from stressline.plans import jobs
from stressline.plans.monitor import Monitor
from stressline.sources.tables import Inputs

from helpers import assert_frames_close


def known_by(inputs, day):
    """The inputs as a run on ``day`` would have found them."""
    end = F.lit(day + datetime.timedelta(1)).cast("timestamp")
    releases = inputs.macro_releases.filter(F.col("released_at") < end)
    newest = releases.groupBy("series_name", "obs_date").agg(F.max_by("value", F.struct("released_at", "release_id")).alias("value"))
    observations = F.collect_list(F.struct(F.date_format("obs_date", "yyyy-MM-dd").alias("date"), "value"))
    macro = newest.groupBy("series_name").agg(F.to_json(F.struct(observations.alias("observations"))).alias("content"))
    snapshots = inputs.filing_index_snapshots.filter(F.col("fetched_at") < end)
    return (
        inputs.with_table("price_bars", inputs.price_bars.filter(F.col("loaded_at") < end))
        .with_table("price_payloads", inputs.price_payloads.filter(F.col("fetched_at") < end))
        .with_table("macro_payloads", macro.withColumn("fetched_at", end))
        .with_table("filing_index_payloads", snapshots)
    )


@pytest.mark.parametrize("size", ["odd"])
def test_runs_equal_those_over_cut_inputs(spark, data_root, size):
    inputs = Inputs(spark, f"{data_root}/{size}")
    days = [datetime.date(2024, 5, 31), datetime.date(2026, 6, 26), datetime.date(2026, 12, 25)]
    got = jobs.index_revision_history(spark, f"{data_root}/{size}", days).toPandas()
    before = None
    for day in days:
        want = Monitor(known_by(inputs, day)).index.select("basket_id", "week", "index").toPandas()
        run = got[got["run_date"] == day]
        assert len(want) > 100
        assert_frames_close(run[["basket_id", "week", "index"]], want, ["basket_id", "week"])
        if before is None:
            assert run["previous_index"].isna().all()
        else:
            merged = run.merge(before, on=["basket_id", "week"], how="left", suffixes=("", "_before"))
            assert (merged["previous_index"].fillna(-1) == merged["index_before"].fillna(-1)).all()
            assert run["revision"].abs().max() > 0
        before = run[["basket_id", "week", "index"]]
