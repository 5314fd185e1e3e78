"""Steps that every index job runs send their rows between tasks once, whatever Spark knows of their size."""

from datetime import date, timedelta

import pytest

from stressline import config
from stressline.operators import episodes, macro, scoring, weekly


@pytest.fixture
def large_tables(spark):
    """Joins are planned as for tables too large to broadcast."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_weeks_are_formed_from_one_reading_of_the_days(spark, large_tables):
    days = [("b", date(2024, 1, 3), 1.0), ("b", date(2024, 1, 5), None), ("b", date(2024, 1, 30), 2.0), ("c", date(2024, 1, 6), None)]
    got = weekly.weekly_last_wide(spark.createDataFrame(days, "basket_id string, date date, x double"), ("x",))
    assert "Join" not in _plan(got)
    fridays = [date(2024, 1, 5) + timedelta(7 * i) for i in range(5)]
    assert sorted(tuple(r) for r in got.collect()) == [*(("b", f, 1.0) for f in fridays[:4]), ("b", fridays[4], 2.0), ("c", fridays[1], None)]


def test_a_basket_is_scored_where_its_weeks_are(spark, large_tables):
    wide = spark.createDataFrame([("b", date(2024, 1, 5), *map(float, range(10)))], ["basket_id", "week", *config.COMPONENTS])
    long = weekly.feature_panel_long(wide)
    assert [(r.component, r.ordinal, r.value) for r in long.collect()] == [(c, i + 1, float(i)) for i, c in enumerate(config.COMPONENTS)]
    assert _plan(scoring.score_panel(long)).count("Exchange") == 1


def test_the_stand_in_for_a_spread_meets_the_calendar_in_one_shuffle(spark, large_tables):
    days = [date(2024, 1, d) for d in range(1, 5)]
    rows = [("b", days[0], None, 20.0, None), ("b", days[1], None, None, False), ("b", days[3], None, 22.0, False), ("c", days[0], 5.0, None, True), ("c", days[1], None, None, True)]
    calendar = spark.createDataFrame(rows, "basket_id string, date date, _hy double, _vix double, _has_spread boolean")
    drawdown = spark.createDataFrame([("b", days[1], -0.5), ("b", days[2], -0.6), ("c", days[1], -0.7)], "basket_id string, date date, drawdown double")
    got = macro.carried_macro(calendar, drawdown)
    assert _plan(got).count("Exchange") == 1
    assert sorted(map(tuple, got.collect()), key=lambda r: r[:2]) == [
        ("b", days[0], None, 20.0, True), ("b", days[1], -0.5, 20.0, True), ("b", days[3], -0.5, 22.0, True), ("c", days[0], 5.0, None, False), ("c", days[1], 5.0, None, False)
    ]


def test_similar_weeks_are_found_beside_each_history(spark, large_tables):
    index = spark.createDataFrame([("b", date(2024, 1, 5), 50.0)], "basket_id string, week date, index double")
    scores = spark.createDataFrame([("b", date(2024, 1, 5), "crowding", 50.0)], "basket_id string, week date, component string, score double")
    lines = _plan(episodes.similar_episodes(index, scores)).split("\n")
    assert not any("CartesianProduct" in line for line in lines)
    # Pairs are neither sorted nor sent on: what leaves the comparison is the nearest years alone.
    (compared,) = (i for i, line in enumerate(lines) if "BroadcastNestedLoopJoin" in line)
    sent = max(i for i, line in enumerate(lines[:compared]) if "Exchange" in line)
    assert any("WindowGroupLimit" in line for line in lines[sent:compared])
    assert any("HashAggregate" in line for line in lines[sent:compared]) and not any("SortAggregate" in line for line in lines[sent:compared])
