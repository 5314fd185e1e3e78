"""A point-in-time week knows what had arrived by its end, and nothing later."""

from datetime import date

import pandas as pd

from stressline.operators import scoring

CUT = date(2025, 6, 27)  # a Friday
KEYS = ["basket_id", "week"]


def test_quantiles_of_the_past(spark):
    values = [3.0, None, 9.0, -4.0, 3.0, 100.0, 5.0, None, -50.0]
    rows = [("b", date(2024, 1, 5 + i), "c", v) for i, v in enumerate(values)]
    panel = spark.createDataFrame(rows, "basket_id string, week date, component string, value double")
    got = scoring.winsorize(panel, 0.1, 0.8, expanding=True).orderBy("week").toPandas()["clipped"]
    for i, value in enumerate(values):
        past = pd.Series(values[: i + 1], dtype=float)
        assert pd.isna(got[i]) if value is None else abs(got[i] - min(max(value, past.quantile(0.1)), past.quantile(0.8))) < 1e-12
