"""A basket's days in one pass, against the dense panel that large baskets take."""

import datetime
import random

import pytest
from pyspark.sql import functions as F

from stressline.operators import basket_days, panel
from stressline.plans.monitor import Monitor
from stressline.sources.tables import Inputs

from helpers import assert_frames_close

START = datetime.date(2024, 1, 1)
KEYS = ["basket_id", "date"]


@pytest.fixture(scope="module")
def closes(spark):
    rng = random.Random(2)
    universe = [("x", t, "benchmark" if t == "B" else "member", i) for i, t in enumerate("PQRSB")] + [("y", "P", "member", 0), ("z", "Q", "context", 0)]
    # Made-up prices with gaps, missing and zero closes, and a day on which R alone traded.
    rows = [(t, START + datetime.timedelta(d), rng.choice([None, 0.0]) if rng.random() < 0.05 else rng.uniform(5, 9)) for t in "PQRSB" for d in range(60) if rng.random() < 0.97]
    rows.append(("R", START + datetime.timedelta(70), 6.0))
    universe = spark.createDataFrame(universe, "basket_id string, ticker string, role string, first_pos int")
    return panel.basket_closes(universe, spark.createDataFrame(rows, "ticker string, date date, close double"))


def test_one_pass_equals_the_dense_panel(closes):
    got = basket_days.basket_days(closes, 8).toPandas()
    want = basket_days.large_basket_days(panel.returns_of(closes), 8).select(*got.columns).toPandas()
    assert got["ai_crowding_corr"].notna().sum() > 20
    assert_frames_close(got, want, KEYS)


def test_baskets_without_a_member_equal_baskets_that_never_listed_it(closes):
    rows = basket_days.basket_days(closes, 8, each_without=True)
    assert {tuple(r[0]) for r in rows.select("basket_id").distinct().collect()} == {("x", t) for t in "PQRS"}
    for ticker in "PR":
        got = rows.filter(F.col("basket_id.without") == ticker).withColumn("basket_id", F.col("basket_id.basket_id")).toPandas()
        want = basket_days.basket_days(closes.filter((F.col("ticker") != ticker) & (F.col("basket_id") == "x")), 8).toPandas()
        assert_frames_close(got, want, KEYS)


def test_features_need_no_dense_panel(spark, data_root):
    monitor = Monitor(Inputs(spark, f"{data_root}/sf0.001"))
    assert monitor.market.count() > 0 and monitor.divergence.count() > 0
    assert "returns" not in vars(monitor) and "close_panel" not in vars(monitor)
