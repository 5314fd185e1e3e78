"""Changes of wording between reports made up for the test."""

import datetime

import pytest

from stressline.operators.wording import filing_language_change

ELIGIBLE = "cik string, pos long, form string, date date, doc_url string"
DOCUMENTS = "doc_url string, cik string, fetched_at timestamp, http_status int, html string"


def test_similarity_to_the_previous_report(spark):
    day, at = (lambda n: datetime.date(2024, n, 1)), (lambda n: datetime.datetime(2024, 12, n))
    texts = {"d0": "Risk <b>risk</b>  up", "d1": "up  RISK <b>risk</b>", "d2": "other words", "d3": "  ", "d4": "words other other", "q0": "risk", "lost": "gone"}
    documents = [(url, "c", at(1), 200, text) for url, text in texts.items()]
    documents += [documents[0]] * 2  # logged several times
    documents += [("d2", "c", at(2), 200, "up up"), ("lost", "c", at(2), 404, "gone")]
    eligible = [("c", 4, "10-K", day(1), "d0"), ("c", 3, "10-K", day(2), "d1"), ("c", 1, "10-K", day(3), "d2"), ("c", 2, "10-K", day(3), "d4")]
    eligible += [("c", 0, "10-K", day(4), "d3"), ("c", 5, "10-Q", day(2), "q0"), ("c", 6, "10-Q", day(1), "lost"), ("e", 0, "10-K", day(1), "never")]
    got = filing_language_change(spark.createDataFrame(eligible, ELIGIBLE), spark.createDataFrame(documents, DOCUMENTS)).collect()
    by_pos = {r.pos: (r.prev_pos, r.similarity, r.n_new_words) for r in got}
    assert by_pos == {
        4: (None, None, None),
        3: (4, pytest.approx(1.0), 0),
        2: (3, 0.0, 2),
        1: (2, 0.0, 1),
        0: (1, None, 0),
        5: (None, None, None),
    }
