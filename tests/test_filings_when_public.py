"""Filing features of a week hold still when later filings arrive."""

from datetime import date

import pytest

from stressline.operators.narrative import eligible_filings, filing_zscore_when_public, weekly_asof_filings

SIGNALS = "ticker string, pos long, date date, ai_density double, efficiency_transform_ratio double, pricing_pressure double, risk_language double"


def _signals(spark, *rows):
    return spark.createDataFrame([("T", pos, day, v, 0.5, v, 2 * v) for pos, day, v in rows], SIGNALS)


def test_filings_are_compared_with_the_newest_public_ones(spark):
    old = [(4, date(2020, 1, 6), 1.0), (3, date(2020, 4, 6), 3.0), (2, date(2020, 7, 6), 5.0)]
    new = [(1, date(2020, 7, 6), 1.0), (0, date(2020, 10, 5), 100.0)]
    z = {r["pos"]: r["ai_density"] for r in filing_zscore_when_public(_signals(spark, *old, *new), n=2).collect()}
    # One filing alone; 1 and 3; both filings of one day, 5 and 1; 1 and 100.
    assert z == pytest.approx({4: 0.0, 3: 1.0, 2: 1.0, 1: -1.0, 0: 1.0})


def test_later_filings_change_no_earlier_row(spark):
    rows = [(9 - k, date(2020, 1 + k, 6), float(k * k % 7)) for k in range(9)]
    full = filing_zscore_when_public(_signals(spark, *rows), n=4).filter("date < '2020-06-01'")
    early = filing_zscore_when_public(_signals(spark, *rows[:5]), n=4)
    assert sorted(full.collect()) == sorted(early.collect())


def test_weeks_run_on_after_the_last_filing(spark):
    means = _signals(spark, (0, date(2020, 1, 6), 1.0)).withColumnRenamed("ticker", "basket_id")
    through = spark.range(1).selectExpr("date '2020-05-01' AS d").scalar()
    weeks = {r["week"]: r["ai_density"] for r in weekly_asof_filings(means, through=through).collect()}
    assert len(weeks) == 17 and weeks[date(2020, 4, 3)] == 1.0 and weeks[date(2020, 4, 10)] is None


def test_a_report_without_a_filing_date_was_never_public(spark):
    index = spark.createDataFrame([("1", 0, "10-K", "2020-03-01", "2019-12-31", "a"), ("1", 1, "10-Q", "", "2019-09-30", "b")], "cik string, pos long, form string, filing_date string, report_date string, doc_url string")
    assert [(r["doc_url"], r["date"]) for r in eligible_filings(index, public_date=True).collect()] == [("a", date(2020, 3, 1))]
