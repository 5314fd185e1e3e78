"""Snapshots, summaries and chart data of a few made-up weeks, worked out by hand."""

import datetime

import pytest

from stressline.operators import report, scoring

W = [datetime.date(2022, 9, 23) + datetime.timedelta(7 * i) for i in range(3)]  # the last is in the chart's range


@pytest.fixture(scope="module")
def index(spark):
    rows = [("a", W[0], 10.0, 5.0, 15.0), ("a", W[1], 45.0, None, None), ("a", W[2], 85.0, 80.0, 90.0), ("b", W[0], 30.0, 20.0, 40.0)]
    return spark.createDataFrame(rows, "basket_id string, week date, index double, band_lower double, band_upper double")


@pytest.fixture(scope="module")
def scores(spark):
    rows = [("a", W[1], "capital_flow", 1, 70.0), ("a", W[1], "crowding", 7, None), ("a", W[2], "capital_flow", 1, None), ("a", W[2], "crowding", 7, 99.0), ("b", W[0], "crowding", 7, 1.0)]
    return spark.createDataFrame(rows, "basket_id string, week date, component string, ordinal int, score double")


def test_latest_snapshot_keeps_missing_scores(index, scores):
    got = sorted(map(tuple, report.latest_snapshot(index, scores).collect()))
    assert got == [
        ("a", W[2], 85.0, 80.0, 90.0, W[2], "capital_flow", 1, None),
        ("a", W[2], 85.0, 80.0, 90.0, W[2], "crowding", 7, 99.0),
        ("b", W[0], 30.0, 20.0, 40.0, W[0], "crowding", 7, 1.0),
    ]


def test_summary_as_of_a_date_restates_the_regime(index, scores):
    got = {r.basket_id: tuple(r)[1:] for r in report.asof_summary(index, scores, str(W[1])).collect()}
    assert got == {
        "a": (W[1], 45.0, "Elevated", "building", {"Capital Flow": 70.0, "Crowding": None}),
        "b": (W[0], 30.0, "Warming", "stable", {"Crowding": 1.0}),
    }


def test_chart_range_falls_back_to_all_weeks(index):
    got = sorted((r.basket_id, r.week) for r in report.since_or_all(index).collect())
    assert got == [("a", W[2]), ("b", W[0])]


def test_wide_history_has_every_index_week(index, scores):
    got = {(r.basket_id, r.week): (r["index"], r.capital_flow, r.crowding, r.narrative) for r in report.timeseries_table(index, scores).collect()}
    assert got == {("a", W[0]): (10.0, None, None, None), ("a", W[1]): (45.0, 70.0, None, None), ("a", W[2]): (85.0, None, 99.0, None), ("b", W[0]): (30.0, None, 1.0, None)}


def test_values_that_are_not_finite(spark):
    values = [1.5, None, float("nan"), float("inf"), float("-inf"), 0.0]
    panel = spark.createDataFrame([("a", W[0], str(i), v) for i, v in enumerate(values)], "basket_id string, week date, component string, value double")
    read = lambda frame: [r.value for r in frame.orderBy("component").collect()]
    assert read(scoring.finite_or_default(panel)) == [1.5, None, None, None, None, 0.0]
    assert read(scoring.finite_or_default(panel, default_zero=True)) == [1.5, 0.0, 0.0, 0.0, 0.0, 0.0]
