"""Scoring: winsorize, rolling robust z-score and logistic scaling.

Every series is keyed by (basket_id, component).  The whole-history
quantiles and the trailing robust statistics are windows over the same
partitioning, so one shuffle serves the whole scoring pass.  A weekly
series is a few thousand rows at most; the rolling median and MAD of all
its rows come from one array of frames (``window`` doubles per row).
"""

from __future__ import annotations

from bisect import insort

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from stressline import config
from stressline.functions.columns import clip, finite_or_null

KEYS = ("basket_id", "component")


def _series() -> Window:
    return Window.partitionBy(*KEYS)


def series_quantiles(panel: DataFrame, q_low: float = config.WINSOR_QUANTILES[0], q_high: float = config.WINSOR_QUANTILES[1]) -> DataFrame:
    """basket_id, component, q_low, q_high, n: exact interpolated quantiles."""
    v = F.col("value")
    g = panel.filter(v.isNotNull()).groupBy(*KEYS).agg(
        F.percentile(v, F.array(F.lit(q_low), F.lit(q_high))).alias("q"), F.count(v).alias("n")
    )
    return g.select(*KEYS, F.get("q", 0).alias("q_low"), F.get("q", 1).alias("q_high"), F.col("n").cast("bigint"))


def approx_series_quantiles(
    panel: DataFrame,
    q_low: float = config.WINSOR_QUANTILES[0],
    q_high: float = config.WINSOR_QUANTILES[1],
    accuracy: int = 10_000,
) -> DataFrame:
    """Like :func:`series_quantiles` with a bounded-memory sketch.

    ``percentile_approx`` with accuracy 10 000 has a rank error of at most
    n / 10 000, inside the 0.001 * n + 1 the result promises; the sketch
    merges map-side, so arbitrarily long series never sit in one buffer.
    """
    v = F.col("value")
    g = panel.filter(v.isNotNull()).groupBy(*KEYS).agg(
        F.percentile_approx(v, [q_low, q_high], accuracy).alias("q"), F.count(v).alias("n")
    )
    return g.select(*KEYS, F.get("q", 0).alias("q_low"), F.get("q", 1).alias("q_high"), F.col("n").cast("bigint"))


def winsorize(
    panel: DataFrame,
    q_low: float = config.WINSOR_QUANTILES[0],
    q_high: float = config.WINSOR_QUANTILES[1],
    expanding: bool = False,
) -> DataFrame:
    """Adds ``clipped``: value clipped to its series' quantiles.

    The quantiles cover the whole history, or with ``expanding`` only the
    rows up to and including the current week (no look-ahead).
    """
    if expanding:
        return _clipped_by_past(panel, q_low, q_high)
    d = panel.withColumn("_q", F.percentile(F.col("value"), F.array(F.lit(q_low), F.lit(q_high))).over(_series()))
    return d.withColumn("clipped", clip(F.col("value"), F.get("_q", 0), F.get("_q", 1))).drop("_q")


def _clipped_by_past(panel: DataFrame, q_low: float, q_high: float) -> DataFrame:
    """Clip each value to the quantiles of its series so far.

    The values met so far stay in order, each new one being put in its place, so a
    week costs no new sort of all weeks before it.
    """

    def clip_series(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("week")
        held: list[float] = []

        def quantile(q: float) -> float:
            place = q * (len(held) - 1)
            low = int(place)
            return held[low] + (place - low) * (held[min(low + 1, len(held) - 1)] - held[low])

        clipped = []
        for value in rows["value"]:
            if pd.isna(value):
                clipped.append(None)
                continue
            insort(held, value)
            clipped.append(min(max(value, quantile(q_low)), quantile(q_high)))
        return rows.assign(clipped=pd.Series(clipped, index=rows.index, dtype="float64"))

    schema = StructType([*panel.schema.fields, StructField("clipped", DoubleType())])
    return panel.groupBy(*KEYS).applyInPandas(clip_series, schema)


def with_robust_z(d: DataFrame, x: str, window: int, out: str = "z") -> DataFrame:
    """Adds the trailing robust z-score of column ``x`` over ``window`` rows.

    Needs max(10, window // 4) non-NULL values in the frame.  scale is
    1.4826 * MAD, or the population deviation when MAD is 0; a zero scale
    gives z = 0 even when the current value is NULL.

    A series' frames are sorted together where the series lies, in one pass.
    """
    if window < 10:
        raise ValueError("window must be at least 10 rows")
    schema = StructType([*d.schema.fields, StructField(out, DoubleType())])
    return d.groupBy(*KEYS).applyInArrow(_robust_z(x, window, out), schema)


def _robust_z(x: str, window: int, out: str):
    def score(rows: pa.Table) -> pa.Table:
        rows = rows.take(pc.sort_indices(rows["week"]))
        missing, values = rows[x].is_null().to_numpy(), rows[x].to_numpy()
        # Missing values sort last, so the first n of a sorted frame are its n values.
        padded = np.concatenate([np.full(window - 1, np.nan), values])
        frames = np.lib.stride_tricks.sliding_window_view(padded, window)
        absent = np.lib.stride_tricks.sliding_window_view(np.concatenate([np.ones(window - 1, bool), missing]), window)
        n = window - absent.sum(axis=1)
        with np.errstate(all="ignore"):
            median = _medians(frames, n)
            mad = _medians(np.abs(frames - median[:, None]), n)
            scale = mad * config.MAD_SCALE
            flat = np.flatnonzero(mad <= 0)
            scale[flat] = _deviations(frames[flat], absent[flat])
            z = np.where(scale == 0, 0.0, (values - median) / scale)
        unknown = (n < max(10, window // 4)) | (missing & (scale != 0))
        return rows.append_column(out, pa.array(z, pa.float64(), mask=unknown))

    return score


def _medians(frames: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Median of the ``n`` values of each frame."""
    ordered, row, mid = np.sort(frames, axis=1), np.arange(len(frames)), n // 2
    upper = ordered[row, np.minimum(mid, frames.shape[1] - 1)]
    return np.where(n % 2 == 1, upper, (ordered[row, mid - 1] + upper) / 2)


def _deviations(frames: np.ndarray, missing: np.ndarray) -> np.ndarray:
    """Population deviation of each frame, its values taken up one by one; exactly 0 where all are equal."""
    n, mean, squares = np.zeros((3, len(frames)))
    for x, has in zip(frames.T, ~missing.T):
        n += has
        apart = np.where(has, x - mean, 0.0)
        step = apart / np.maximum(n, 1)
        mean += step
        squares += apart * (apart - step)
    return np.sqrt(squares / n)


def logistic(z: F.Column) -> F.Column:
    """100 / (1 + exp(-z)) with z clipped to +/-20; NULL stays NULL."""
    c = clip(z, -config.LOGISTIC_CLIP, config.LOGISTIC_CLIP)
    return finite_or_null(F.lit(100.0) / (F.lit(1.0) + F.exp(-c)))


def score_panel(
    panel: DataFrame,
    window: int = config.SCORE_WINDOW,
    q_low: float = config.WINSOR_QUANTILES[0],
    q_high: float = config.WINSOR_QUANTILES[1],
    expanding: bool = False,
) -> DataFrame:
    """Adds clipped, z and score to a long (basket_id, week, component, value) panel.

    NULL inputs keep their row and their place in the frame.  ``expanding``
    winsorizes with quantiles of the past only.
    """
    d = winsorize(panel, q_low, q_high, expanding)
    d = with_robust_z(d, "clipped", window)
    return d.withColumn("score", logistic(F.col("z")))


def component_scores(scored: DataFrame) -> DataFrame:
    """basket_id, week, component, ordinal, score."""
    return scored.select("basket_id", "week", "component", "ordinal", "score")


def finite_or_default(panel: DataFrame, default_zero: bool = False) -> DataFrame:
    """basket_id, week, component, value with NaN and infinities made missing.

    With ``default_zero`` missing values (including NULL) become 0.
    """
    v = finite_or_null(F.col("value"))
    if default_zero:
        v = F.coalesce(v, F.lit(0.0))
    return panel.select("basket_id", "week", "component", v.alias("value"))
