"""Weekly resampling and the ten weekly component inputs.

A date's week is the Friday on or after it.  Each column takes the value
of its latest non-NULL date within the week; empty weeks between a basket's
first and last carry the values before them.  The panel then lines the daily
sources up on the market weeks and carries narrative features at most 13
market weeks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stressline import config
from stressline.functions.columns import ffill, friday_of

MARKET_COLUMNS = ("ai_relative_strength", "ai_price_acceleration", "ai_volatility", "ai_vol_of_vol", "ai_returns", "bench_returns")
DIVERGENCE_COLUMNS = ("ai_dispersion", "ai_crowding_corr")
MACRO_COLUMNS = ("hy_spread", "vix")
NARRATIVE_COLUMNS = ("ai_density", "efficiency_transform_trend", "pricing_pressure", "risk_language")


def week_spine(bounds: DataFrame) -> DataFrame:
    """Every Friday from ``first_week`` to ``last_week`` per basket."""
    return bounds.select(
        "basket_id",
        F.explode(F.sequence("first_week", "last_week", F.expr("INTERVAL 7 DAYS"))).alias("week"),
    )


def weekly_last_wide(daily: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """basket_id, week and each column resampled to Friday weeks (wide).

    A week without dates repeats the one before it, so each week is spread over the
    empty ones that follow, and the daily rows are read once.
    """
    d = daily.filter(F.col("date").isNotNull()).withColumn("week", friday_of(F.col("date")))
    last = [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("date"))).alias(c) for c in columns]
    w = Window.partitionBy("basket_id").orderBy("week")
    filled = d.groupBy("basket_id", "week").agg(*last).select(
        "basket_id", "week", F.lead("week").over(w).alias("_next"), *[ffill(F.col(c), w).alias(c) for c in columns]
    )
    until = F.coalesce(F.date_sub("_next", 7), F.col("week"))
    return filled.select("basket_id", F.explode(F.sequence("week", until, F.expr("INTERVAL 7 DAYS"))).alias("week"), *columns)


def to_long(wide: DataFrame, source: str, columns: tuple[str, ...]) -> DataFrame:
    """Unpivot a wide weekly table to (source, basket_id, week, feature, value)."""
    long = wide.unpivot(["basket_id", "week"], list(columns), "feature", "value")
    return long.select(F.lit(source).alias("source"), "basket_id", "week", "feature", F.col("value").cast("double"))


def carry_narrative(market_weeks: DataFrame, narrative: DataFrame, limit: int = config.NARRATIVE_CARRY_WEEKS) -> DataFrame:
    """Narrative features on market weeks, carried at most ``limit`` market weeks.

    A market week takes the narrative row of the same week, else the latest
    earlier narrative row if it lies at most ``limit`` market weeks back.
    Output: basket_id, week and the narrative columns.
    """
    w = Window.partitionBy("basket_id").orderBy("week")
    weeks = market_weeks.select("basket_id", "week").withColumn("_idx", F.row_number().over(w))
    nar = narrative.select("basket_id", "week", *NARRATIVE_COLUMNS).withColumn("_has", F.lit(True))
    j = weeks.join(nar, ["basket_id", "week"], "left")
    src = F.when(F.col("_has"), F.struct(F.col("_idx").alias("i"), *[F.col(c) for c in NARRATIVE_COLUMNS]))
    j = j.withColumn("_src", F.last(src, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    keep = (F.col("_idx") - F.col("_src.i")) <= limit
    return j.select("basket_id", "week", *[F.when(keep, F.col(f"_src.{c}")).alias(c) for c in NARRATIVE_COLUMNS])


def feature_panel_wide(market_w: DataFrame, divergence_w: DataFrame, macro_w: DataFrame, narrative: DataFrame) -> DataFrame:
    """basket_id, week and the ten component inputs, one row per market week."""
    m = market_w.select("basket_id", "week", "ai_relative_strength", "ai_price_acceleration", "ai_volatility", "ai_vol_of_vol")
    d = divergence_w.select("basket_id", "week", "ai_dispersion", "ai_crowding_corr")
    mac = macro_w.select("basket_id", "week", "hy_spread")
    nar = carry_narrative(m, narrative)
    j = m.join(d, ["basket_id", "week"], "left").join(mac, ["basket_id", "week"], "left").join(nar, ["basket_id", "week"], "left")
    return j.select(
        "basket_id",
        "week",
        F.col("ai_relative_strength").alias("capital_flow"),
        F.col("ai_price_acceleration").alias("revenue_reality"),
        F.col("ai_vol_of_vol").alias("model_economics"),
        (-F.col("efficiency_transform_trend")).alias("narrative"),
        F.col("hy_spread").alias("macro_liquidity"),
        F.col("ai_dispersion").alias("dispersion"),
        F.col("ai_crowding_corr").alias("crowding"),
        F.col("ai_volatility").alias("volatility"),
        F.col("pricing_pressure").alias("pricing_pressure"),
        (F.col("ai_relative_strength") + F.col("ai_density") + F.col("ai_crowding_corr")).alias("expectation_load"),
    )


def feature_panel_long(wide: DataFrame) -> DataFrame:
    """basket_id, week, component, ordinal, value: one row per component and week.

    A basket's weeks are brought together before they are made ten times as many.
    Its series then stay in one place while they are scored and stored, and whoever sums up a
    week's components does most of it before a shuffle.
    """
    cells = [F.struct(F.lit(c).alias("component"), F.lit(i).alias("ordinal"), F.col(c).cast("double").alias("value")) for i, c in enumerate(config.COMPONENTS, 1)]
    return wide.repartition("basket_id").select("basket_id", "week", F.inline(F.array(*cells)))
