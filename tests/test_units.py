"""Small hand-built inputs for the edge cases of single operators."""

import math
from datetime import date, datetime, timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F

from stressline.functions.columns import numeric_or_null
from stressline.functions import clip, component_label, regime_of, sigma_text
from stressline.operators import composite, scoring, text
from stressline.plans import jobs
from stressline.plans.monitor import Monitor
from stressline.sources.macro import macro_json_ingest
from stressline.sources.tables import Inputs

from helpers import assert_frames_close


def _series(spark, values, component="capital_flow", start=date(2020, 1, 3)):
    rows = [("b1", start + timedelta(days=7 * i), component, 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "basket_id string, week date, component string, ordinal int, value double")


def test_clip_keeps_null_and_bounds(spark):
    df = spark.createDataFrame([(None,), (-50.0,), (5.0,), (50.0,)], "x double")
    got = [r[0] for r in df.select(clip(F.col("x"), -20.0, 20.0)).collect()]
    assert got == [None, -20.0, 5.0, 20.0]


def test_scores_keep_length_and_range_and_zero_gives_fifty(spark):
    vals = [float(i % 7) if i % 5 else None for i in range(60)] + [1000.0]
    scored = scoring.score_panel(_series(spark, vals)).orderBy("week").toPandas()
    assert len(scored) == len(vals)
    s = scored["score"].dropna()
    assert ((s > 0) & (s < 100)).all()
    assert scored["clipped"].max() < 1000.0  # the outlier is clipped to the upper quantile
    z0 = spark.createDataFrame([(0.0,), (None,), (25.0,)], "z double").select(scoring.logistic(F.col("z"))).collect()
    assert z0[0][0] == 50.0 and z0[1][0] is None and 99.9 < z0[2][0] < 100.0


def test_constant_series_scores_fifty_even_when_missing(spark):
    vals = [3.0] * 30 + [None]
    z = scoring.with_robust_z(_series(spark, vals).withColumn("clipped", F.col("value")), "clipped", 104).orderBy("week").toPandas()["z"]
    assert z.iloc[:25].isna().all()  # fewer than max(10, 104 // 4) values
    assert (z.iloc[25:] == 0.0).all()


def test_window_below_ten_is_rejected(spark):
    with pytest.raises(ValueError):
        scoring.with_robust_z(_series(spark, [1.0] * 20), "value", 9)


def test_regime_boundaries(spark):
    df = spark.createDataFrame([(v,) for v in [0.0, 19.999, 20.0, 40.0, 60.0, 79.9, 80.0, -1.0, float("nan")]], "i double")
    got = [r[0] for r in df.select(regime_of(F.col("i"))).collect()]
    assert got == ["Calm", "Calm", "Warming", "Elevated", "Stressed", "Stressed", "Fragile", "Fragile", "Fragile"]


def test_labels_and_sigma_text(spark):
    df = spark.createDataFrame([("capital_flow",), ("funding_gap",), ("AI_beta_2x",)], "c string")
    assert [r[0] for r in df.select(component_label(F.col("c"))).collect()] == ["Capital Flow", "Funding Gap", "Ai Beta 2x"]
    s = spark.createDataFrame([(1.25,), (-0.04,), (None,), (0.35,)], "s double")
    assert [r[0] for r in s.select(sigma_text(F.col("s"))).collect()] == ["+1.2σ", "-0.0σ", "", "+0.3σ"]


def test_term_matching_is_plain_substring(spark):
    lexicon = text.lexicon_of([("ai ", "ai"), ("cost", "efficiency"), ("price pressure", "pricing")])
    # Made-up filing snippets for the test.
    docs = spark.createDataFrame(
        [
            ("d1", "Shanghai  growth; AI. <b>cost</b>costs"),
            ("d2", "PRICE\u00a0pressure and price\npressure ai "),
            ("d3", ""),
        ],
        "doc_url string, html string",
    )
    got = text.lexicon_counts(text.with_counts(docs, lexicon)).toPandas().set_index(["doc_url", "category"])
    assert got.loc[("d1", "ai"), "hits"] == 1  # 'shanghai ' yes, 'ai.' no
    assert got.loc[("d1", "efficiency"), "hits"] == 2
    assert got.loc[("d2", "pricing"), "hits"] == 2  # no-break space and newline collapse to a blank
    assert got.loc[("d2", "ai"), "hits"] == 1  # white space is collapsed, not trimmed, so a final "ai " counts
    assert got.loc[("d3", "ai"), "word_count"] == 1


def test_composite_ignores_unknown_and_handles_zero_weights(spark):
    scores = spark.createDataFrame(
        [("b", date(2024, 1, 5), "capital_flow", 1, 80.0), ("b", date(2024, 1, 5), "narrative", 4, 40.0),
         ("b", date(2024, 1, 12), "capital_flow", 1, None), ("b", date(2024, 1, 12), "narrative", 4, 10.0)],
        "basket_id string, week date, component string, ordinal int, score double",
    )
    weights = spark.createDataFrame([("capital_flow", 0.0), ("narrative", 0.0), ("funding_gap", 1.0)], "component string, weight double")
    got = composite.composite_band(composite.composite(scores, weights)).orderBy("week").toPandas()
    assert got["index"].tolist() == [0.0, 0.0]
    assert got["band_lower"].iloc[0] == 0.0 and got["band_upper"].iloc[0] == pytest.approx(20 * math.sqrt(2))
    assert pd.isna(got["band_lower"].iloc[1])


def test_baskets_are_independent_and_order_free(spark, data_root):
    folder = f"{data_root}/sf0.01"
    inputs = Inputs(spark, folder)
    whole = Monitor(inputs).index.toPandas()
    one = whole["basket_id"].iloc[0]
    alone_inputs = inputs.with_table("baskets", inputs.baskets.filter(F.col("basket_id") == one))
    shuffled = alone_inputs.with_table("price_bars", inputs.price_bars.repartition(7, "bar_id").orderBy(F.rand(3)))
    alone = Monitor(shuffled).index.toPandas()
    assert_frames_close(alone, whole[whole["basket_id"] == one], ["basket_id", "week"], rel=1e-12)


def test_numbers_carry_no_type_suffix(spark):
    texts = ["1.5", " -2 ", "3e2", ".5", "4.", "1.5d", "2f", "0x10", "NaN", "", ".", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r.v for r in rows.select("i", numeric_or_null(F.col("t")).alias("v")).orderBy("i").collect()]
    assert got == [1.5, -2.0, 300.0, 0.5, 4.0] + [None] * 7


def test_lexicon_of_any_size_counts_its_own_categories(spark):
    terms = spark.createDataFrame([(f"term{i:05d}", f"c{i % 3}") for i in range(12_000)], "term string, category string")
    page = spark.createDataFrame([("u", "Term00001 and term00004, <b>term00002</b>")], "doc_url string, html string")
    got = text.lexicon_counts(text.with_counts(page, text.read_lexicon(terms))).collect()
    assert {(r.category, r.hits, r.word_count) for r in got} == {("c0", 0, 4), ("c1", 2, 4), ("c2", 1, 4)}


def test_macro_downloads_worked_out_by_hand(spark):
    day = datetime(2024, 1, 2)
    bodies = {
        "good": '{"observations": [{"date": "2024-01-01", "value": "1.5"}, {"date": "2024-01-02", "value": "."}, {"date": "x", "value": "2"}]}',
        "none": '{"observations": []}',
        "error": '{"error_code": 400}',
        "broken": '{"observations": [{"date": "2024-01-01"',
        "blank": "",
    }
    frame = spark.createDataFrame([(k, k, day, v) for k, v in bodies.items()], "series_name string, source_id string, fetched_at timestamp, content string")
    found = macro_json_ingest(frame)
    assert {(r.series, str(r.date), r.value) for r in found.rows.collect()} == {("good", "2024-01-01", 1.5), ("good", "2024-01-02", None)}
    assert {(r.series, r.reason) for r in found.skipped.collect()} == {("none", "empty"), ("error", "no_observations"), ("broken", "not_json"), ("blank", "not_json")}
