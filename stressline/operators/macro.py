"""Macro features on each basket's trading calendar.

Macro values are matched to calendar dates exactly and then carried
forward without limit; values dated on non-calendar days are never used.
When no credit-spread series exists at all, the basket's benchmark
drawdown stands in for it (not sign-flipped).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stressline import config
from stressline.functions.columns import ffill, past_rows


def benchmark_drawdown(
    closes: DataFrame,
    n: int = config.DRAWDOWN_WINDOW,
    min_rows: int = config.DRAWDOWN_MIN_ROWS,
) -> DataFrame:
    """basket_id, date, drawdown of the benchmark against its 63-row high.

    Over the benchmark's non-NULL closes in date order: close over the
    maximum of the current and 62 previous closes, minus one; NULL below
    ``min_rows`` rows in the frame or when the maximum is 0.
    """
    b = closes.filter(F.col("is_bench") & F.col("close").isNotNull()).select("basket_id", "date", "close")
    w = past_rows(Window.partitionBy("basket_id").orderBy("date"), n)
    dd = F.when(F.count(F.lit(1)).over(w) >= min_rows, F.try_divide(F.col("close"), F.max("close").over(w)) - 1)
    return b.select("basket_id", "date", dd.alias("drawdown"))


def macro_features(calendar: DataFrame, macro: DataFrame, drawdown: DataFrame) -> DataFrame:
    """basket_id, date, hy_spread, vix, used_fallback on every calendar date.

    ``calendar`` holds (basket_id, date); ``macro`` is the (series, date,
    value) table; ``drawdown`` comes from :func:`benchmark_drawdown`.  The
    per-date macro table is as long as the series calendar, so it is
    broadcast behind a size check.
    """
    has_spread = macro.select(F.max(F.col("series") == config.SPREAD_SERIES)).scalar()
    base = calendar.join(macro_by_date(macro), "date", "left").withColumn("_has_spread", has_spread)
    # Nothing is worked out for the drawdown where the spread makes it needless.
    return carried_macro(base, drawdown.filter(~F.coalesce(has_spread, F.lit(False))))


def macro_by_date(macro: DataFrame, *keys: str) -> DataFrame:
    """keys, date, _hy, _vix: the spread and the volatility index side by side."""
    return macro.filter(F.col("series").isin(config.SPREAD_SERIES, config.VOL_SERIES)).groupBy(*keys, "date").agg(
        F.max(F.when(F.col("series") == config.SPREAD_SERIES, F.col("value"))).alias("_hy"),
        F.max(F.when(F.col("series") == config.VOL_SERIES, F.col("value"))).alias("_vix"),
    )


def carried_macro(base: DataFrame, drawdown: DataFrame) -> DataFrame:
    """Calendar rows with _hy, _vix and _has_spread, each value carried forward.

    Both sides have a row per basket and date at most.  They meet where the values are
    carried forward, so the calendar is sent once.
    """
    days = base.select("basket_id", "date", "_hy", "_vix", F.coalesce("_has_spread", F.lit(False)).alias("_has_spread"), F.lit(None).cast("double").alias("drawdown"))
    stand_in = drawdown.select("basket_id", "date", *(F.lit(None).cast(kind).alias(c) for c, kind in days.dtypes[2:5]), "drawdown")
    both = days.unionByName(stand_in).repartition("basket_id").groupBy("basket_id", "date")
    # Only calendar rows tell whether there is a spread.
    joined = both.agg(*(F.max(c).alias(c) for c in days.columns[2:])).filter(F.col("_has_spread").isNotNull())
    w = Window.partitionBy("basket_id").orderBy("date")
    spread = F.when(F.col("_has_spread"), F.col("_hy")).otherwise(F.col("drawdown"))
    return joined.select("basket_id", "date", ffill(spread, w).alias("hy_spread"), ffill(F.col("_vix"), w).alias("vix"), (~F.col("_has_spread")).alias("used_fallback"))
