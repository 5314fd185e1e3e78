"""Prices after reports, spreading phrases and look-alikes of baskets, on small made-up inputs."""

import datetime
import random

import numpy as np
import pytest

from stressline.operators.panel import basket_candidates, cross_section, returns_panel
from stressline.operators.reaction import reaction_levels, report_cases
from stressline.operators.text import METRICS
from stressline.operators.wording import spreading_phrases

START = datetime.date(2024, 1, 1)
PANEL = "ticker string, date date, close double"
UNIVERSE = "basket_id string, ticker string, role string, first_pos int"


def day(n: int) -> datetime.date:
    return START + datetime.timedelta(n)


def test_return_after_a_report(spark):
    # A's prices stand on even days, 100 + day; the market has prices on days 0, 9 and 40.
    closes = [("A", day(d), 100.0 + d) for d in range(0, 60, 2)] + [("A", day(11), None), ("A", day(13), 0.0)]
    closes += [("M", day(0), 10.0), ("M", day(9), 20.0), ("M", day(40), 30.0), ("N", day(0), 1.0)]
    universe = [("x", "M", "benchmark", 0), ("y", "M", "benchmark", 0), ("z", "N", "benchmark", 0), ("x", "A", "member", 1)]
    reports = [("A", day(d), float(d), 0.0, 0.0, 0.0) for d in (0, 1, 10, 11, 19, 20)] + [("unpriced", day(10), 1.0, 0.0, 0.0, 0.0)]
    schema = "ticker string, public date, " + ", ".join(f"{m} double" for m in METRICS)
    got = report_cases(spark.createDataFrame(reports, schema), spark.createDataFrame(closes, PANEL), spark.createDataFrame(universe, UNIVERSE)).collect()
    # Day 0 has no price before it, and from day 19 on only 20 prices are left.
    want = {1.0: 142 / 100 - 30 / 10, 10.0: 150 / 108 - 30 / 10, 11.0: 152 / 110 - 30 / 20}
    assert {r[0]: r.excess for r in got} == pytest.approx(want)


def test_levels_count_the_smaller_values(spark):
    rng = random.Random(2)
    cases = [(*(float(rng.choice([0, 0, rng.randrange(900)])) for _ in METRICS), rng.uniform(-1, 1)) for _ in range(2003)]
    got = {(r.metric, r.level): r[2:] for r in reaction_levels(spark.createDataFrame(cases, ", ".join(f"{m} double" for m in METRICS) + ", excess double")).collect()}
    want = {}
    for i, metric in enumerate(METRICS):
        values = np.array([c[i] for c in cases])
        for c in cases:
            want.setdefault((metric, 1 + 5 * int((values < c[i]).sum()) // len(cases)), []).append(c[-1])
    assert set(got) == set(want)
    for key, found in want.items():
        np.testing.assert_allclose(got[key], (len(found), np.mean(found), np.mean(np.array(found) < 0)))


def test_phrases_newly_taken_up(spark):
    documents = {
        "a1": "Cloud   margin. old news",
        "a2": "<b>Old</b>&nbsp;NEWS\n fläche und4more cloud-first",
        "b1": "nothing here",
        "b2": "old news, old news",
        "c1": "old news alone",
        "d1": "old news",
        "d2": "gone",
    }
    fetched = [(url, datetime.datetime(2024, 1, 1), 200, html) for url, html in documents.items()] + [("d2", datetime.datetime(2024, 1, 2), 404, "old news")]
    fetched.append(fetched[1])
    listed = [("a", 1, day(0), "a1"), ("a", 0, day(90), "a2"), ("b", 1, day(90), "b1"), ("b", 0, day(90), "b2"), ("c", 0, day(0), "c1"), ("d", 1, day(0), "d1"), ("d", 0, day(9), "d2")]
    got = spreading_phrases(
        spark.createDataFrame(listed, "cik string, pos bigint, date date, doc_url string"),
        spark.createDataFrame(fetched, "doc_url string, fetched_at timestamp, http_status int, html string"),
        spark.createDataFrame([("news ", "ai"), ("zzz", "risk")], "term string, category string"),
    ).collect()
    # c has one report, and d's second one was not fetched.  a had old news before.
    assert [tuple(r) for r in got] == [
        ("old news", 1, 2, True),
        ("fläche und", 1, 1, False),
        ("more cloud", 1, 1, False),
        ("news fläche", 1, 1, True),
    ]


def test_candidates_equal_a_loop(spark):
    rng = random.Random(4)
    tickers = {t: {d: rng.choice([0.0, None] + [rng.uniform(5, 9)] * 60) for d in range(300) if rng.random() < 0.97} for t in [f"T{i:02}" for i in range(16)]}
    tickers["T14"] = dict.fromkeys(range(300), 7.0)
    tickers["T15"] = {d: 5.0 + d % 3 for d in range(200, 300)}
    tickers["T13"] = dict(tickers["T12"])
    universe = [("x", "T00", "member", 0), ("x", "T01", "member", 1), ("x", "T02", "benchmark", 2), ("y", "T03", "member", 0), ("z", "T04", "context", 0), ("w", "none", "member", 0)]
    panel = spark.createDataFrame([(t, day(d), v) for t, row in tickers.items() for d, v in row.items()], PANEL)
    frame = spark.createDataFrame(universe, UNIVERSE)
    got = basket_candidates(frame, panel, cross_section(returns_panel(frame, panel))).collect()
    assert {r.basket_id for r in got} == {"x", "y"}

    def returns(ticker, calendar):
        price = [tickers[ticker].get(d) for d in calendar]
        return [None] + [b / a - 1 if a and b is not None else None for a, b in zip(price, price[1:])]

    for basket, own, members in (("x", ("T00", "T01", "T02"), ("T00", "T01")), ("y", ("T03",), ("T03",))):
        calendar = sorted({d for t in own for d in tickers[t]})
        rows = [[r for r in row if r is not None] for row in zip(*(returns(t, calendar) for t in members))]
        mean = [sum(r) / len(r) if r else None for r in rows]
        found = []
        for t in tickers:
            both = [(a, b) for a, b in list(zip(mean, returns(t, calendar)))[-252:] if a is not None and b is not None]
            if t not in {*own, "T02", "T04", "T14"} and len(both) >= 126:
                found.append((-np.corrcoef(np.array(both).T)[0, 1], t, len(both)))
        want = sorted((round(c, 9), t, n) for c, t, n in found)[:10]
        assert [(round(-r.corr, 9), r.ticker, r.n_dates) for r in sorted(got, key=lambda r: r["rank"]) if r.basket_id == basket] == want
