"""Macro values count from the day they were published."""

from datetime import date, datetime

from stressline.sources.macro import macro_values_when_public

RELEASES = "release_id long, series_name string, obs_date date, value string, released_at timestamp"


def test_newest_public_observation_by_day(spark):
    rows = [
        (1, "vix", date(2024, 1, 1), "10", datetime(2024, 1, 1, 21)),
        (2, "vix", date(2024, 1, 2), ".", datetime(2024, 1, 2, 21)),  # published as missing: no news
        (3, "vix", date(2024, 1, 4), "14", datetime(2024, 1, 4, 21)),
        (4, "vix", date(2024, 1, 2), "12", datetime(2024, 1, 5, 9)),  # late, and older than what is known
        (5, "vix", date(2024, 1, 4), "15", datetime(2024, 1, 6, 9)),  # a revision of the newest, on a Saturday
        (6, "vix", date(2024, 1, 4), "16", datetime(2024, 1, 6, 10)),
        (7, "vix", None, "99", datetime(2024, 1, 7, 9)),
        (8, None, date(2024, 1, 7), "99", datetime(2024, 1, 7, 9)),
        (9, "vix", date(2024, 1, 8), "99", None),
    ]
    got = {r["date"].day: r["value"] for r in macro_values_when_public(spark.createDataFrame(rows, RELEASES)).collect()}
    assert got == {1: 10.0, 2: 10.0, 3: 10.0, 4: 14.0, 5: 14.0, **{d: 16.0 for d in range(6, 13)}}


def test_no_releases(spark):
    assert macro_values_when_public(spark.createDataFrame([], RELEASES)).collect() == []
