"""Runs with and without late bars share one reading of the bars and of each basket's closes."""

import datetime

from pyspark.sql import functions as F

from stressline.operators import basket_days, panel
from stressline.plans import comparisons
from stressline.plans.monitor import Monitor
from stressline.sources import prices
from stressline.sources.tables import Inputs

from helpers import assert_frames_close

DAY = datetime.date(2024, 1, 1)
CUTOFF = datetime.datetime(2024, 2, 1, tzinfo=datetime.timezone.utc)


def _closes(spark):
    # Made-up deliveries: (id, ticker, day, close, day of the load); none is undated but the last.
    bars = [(1, "A", 0, 5.0, 0), (2, "A", 0, 6.0, 40), (3, "A", 1, 7.0, 1), (4, "A", 2, 8.0, 50), (5, "a ", 3, 9.0, 3), (6, "A", 3, None, 60), (7, "A", 4, 3.0, 31), (8, "B", 0, 2.0, 45), (9, "B", 1, 4.0, None)]
    loaded = lambda n: None if n is None else datetime.datetime(2024, 1, 1, tzinfo=datetime.timezone.utc) + datetime.timedelta(n)
    rows = [(i, t, DAY + datetime.timedelta(d), c, loaded(n)) for i, t, d, c, n in bars]
    bars = spark.createDataFrame(rows, "bar_id bigint, ticker string, trade_date date, close double, loaded_at timestamp")
    downloads = spark.createDataFrame([("B", DAY, 1.0), ("B", DAY + datetime.timedelta(1), 1.5)], "ticker string, date date, close double")
    return bars, downloads, prices.closes_by_cutoff(bars, downloads, F.lit(CUTOFF))


def test_closes_with_and_without_late_bars(spark):
    bars, downloads, both = _closes(spark)
    early = both.filter("in_time").select("ticker", "date", F.when(F.col("revised"), F.col("close_before")).otherwise(F.col("close")).alias("close"))
    for got, known in ((both, bars), (early, bars.filter(F.col("loaded_at") <= F.lit(CUTOFF)))):
        want = prices.daily_close_panel(known, downloads).drop("source")
        assert_frames_close(got.select("ticker", "date", "close").toPandas(), want.toPandas(), ["ticker", "date"])
    assert both.filter("revised").count() == 4 and both.filter("NOT in_time").count() == 1


def test_days_with_and_without_late_bars(spark):
    bars, downloads, both = _closes(spark)
    universe = spark.createDataFrame([("x", "A", "member", 0), ("x", "B", "member", 1), ("y", "B", "benchmark", 0)], "basket_id string, ticker string, role string, first_pos int")
    days = basket_days.basket_days_by_cutoff(both.join(panel.listed_tickers(universe), "ticker"), 2)
    for in_time, known in ((False, bars), (True, bars.filter(F.col("loaded_at") <= F.lit(CUTOFF)))):
        want = basket_days.basket_days(panel.basket_closes(universe, prices.daily_close_panel(known, downloads)), 2)
        assert_frames_close(days.filter(F.col("in_time") == in_time).drop("in_time").toPandas(), want.toPandas(), ["basket_id", "date"])


def test_bars_are_read_once_for_both_runs(spark, data_root):
    full = Monitor(Inputs(spark, f"{data_root}/sf0.001"))
    early = comparisons.without_late_bars(full, F.lit(CUTOFF))
    for run in (full, early):
        assert not any("price_bars" in file for file in run.xs.inputFiles() + run.basket_closes.inputFiles())
    assert full.xs.inputFiles() == early.xs.inputFiles()
