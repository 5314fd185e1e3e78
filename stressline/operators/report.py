"""Reporting: snapshots, summaries, movers, weekly rules and explanations.

Rules are evaluated for every (basket, week); the report takes the latest
week per basket.  Component scores are pivoted to one column per
component (ten fixed columns), with a presence flag per component so an
absent component stays distinct from a NULL score.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stressline import config
from stressline.functions.columns import past_rows
from stressline.functions.labels import component_label, interpretation_of, regime_of, sigma_text


def labelled_components(weights: DataFrame) -> DataFrame:
    """component, label for the ten components and every weighted name."""
    fixed = weights.sparkSession.createDataFrame([(c,) for c in config.COMPONENTS], "component string")
    keys = fixed.unionByName(weights.select("component")).distinct()
    return keys.select("component", component_label(F.col("component")).alias("label"))


def pivot_scores(scores: DataFrame) -> DataFrame:
    """basket_id, week, one score column and one ``has_<c>`` flag per component."""
    aggs = []
    for c in config.COMPONENTS:
        is_c = F.col("component") == c
        aggs.append(F.max(F.when(is_c, F.col("score"))).alias(c))
        aggs.append(F.max(is_c).alias(f"has_{c}"))
    return scores.groupBy("basket_id", "week").agg(*aggs)


def timeseries_table(index: DataFrame, scores: DataFrame) -> DataFrame:
    """stress_index rows with the ten component scores side by side."""
    wide = pivot_scores(scores).select("basket_id", "week", *config.COMPONENTS)
    return index.select("basket_id", "week", "index", "band_lower", "band_upper").join(wide, ["basket_id", "week"], "left")


def latest_snapshot(index: DataFrame, scores: DataFrame) -> DataFrame:
    """Latest index row and latest component week per basket, one row per component."""
    last = index.groupBy("basket_id").agg(
        F.max_by(F.struct("week", "index", "band_lower", "band_upper"), "week").alias("l")
    )
    last = last.select(
        "basket_id",
        F.col("l.week").alias("asof"),
        F.col("l.index").alias("index"),
        F.col("l.band_lower").alias("band_lower"),
        F.col("l.band_upper").alias("band_upper"),
    )
    cw = scores.groupBy("basket_id").agg(F.max("week").alias("component_week"))
    comps = (
        scores.join(cw, "basket_id")
        .filter(F.col("week") == F.col("component_week"))
        .select("basket_id", "component_week", "component", "ordinal", "score")
    )
    return last.join(comps, "basket_id").select(
        "basket_id", "asof", "index", "band_lower", "band_upper", "component_week", "component", "ordinal", "score"
    )


def summary(snapshot: DataFrame) -> DataFrame:
    """basket_id, asof, index, regime, interpretation, components map (label -> score)."""
    entry = F.struct(F.col("ordinal"), component_label(F.col("component")).alias("k"), F.col("score").alias("v"))
    g = snapshot.groupBy("basket_id").agg(
        F.first("asof").alias("asof"), F.first("index").alias("index"), F.array_sort(F.collect_list(entry)).alias("_e")
    )
    regime = regime_of(F.col("index"))
    comps = F.map_from_entries(F.transform("_e", lambda e: F.struct(e["k"].alias("key"), e["v"].alias("value"))))
    return g.select(
        "basket_id",
        "asof",
        "index",
        regime.alias("regime"),
        interpretation_of(regime).alias("interpretation"),
        comps.alias("components"),
    )


def asof_summary(index: DataFrame, scores: DataFrame, asof_date: str) -> DataFrame:
    """summary formed from the weeks on or before ``asof_date`` (after scoring)."""
    cut = F.lit(asof_date).cast("date")
    return summary(latest_snapshot(index.filter(F.col("week") <= cut), scores.filter(F.col("week") <= cut)))


def since_or_all(index: DataFrame, start: str = config.CHART_START) -> DataFrame:
    """Index rows from ``start`` on, or all rows of a basket with none after it."""
    s = F.lit(start).cast("date")
    any_after = F.max(F.col("week") >= s).over(Window.partitionBy("basket_id"))
    d = index.withColumn("_any", any_after)
    return d.filter((F.col("week") >= s) | ~F.col("_any")).select("basket_id", "week", "index", "band_lower", "band_upper")


def delta_sigma(scores: DataFrame, window: int = config.DELTA_SIGMA_WINDOW, min_rows: int = config.DELTA_SIGMA_MIN_ROWS) -> DataFrame:
    """basket_id, week, component, ordinal, delta, sigma per component row."""
    w = Window.partitionBy("basket_id", "component").orderBy("week")
    d = scores.withColumn("delta", F.col("score") - F.lag("score").over(w))
    fw = past_rows(w, window)
    sd = F.when(F.count("delta").over(fw) >= min_rows, F.stddev_samp("delta").over(fw))
    d = d.withColumn("_sd", sd)
    sigma = (
        F.when(F.col("delta").isNull() | F.col("_sd").isNull(), None)
        .when(F.col("_sd") == 0, F.lit(0.0))
        .otherwise(F.try_divide(F.col("delta"), F.col("_sd")))
    )
    return d.select("basket_id", "week", "component", "ordinal", "delta", sigma.alias("sigma"))


def top_movers(ds: DataFrame, top_n: int = config.MOVERS_TOP_N) -> DataFrame:
    """basket_id, rank, component, name, delta, sigma, sigma_text of the latest week."""
    per_basket = ds.groupBy("basket_id").agg(F.max("week").alias("_last"), F.count_distinct("week").alias("_weeks"))
    latest = ds.join(per_basket, "basket_id").filter(
        (F.col("week") == F.col("_last")) & (F.col("_weeks") >= 2) & F.col("delta").isNotNull()
    )
    w = Window.partitionBy("basket_id").orderBy(F.abs(F.col("delta")).desc(), F.col("ordinal"))
    ranked = latest.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= top_n)
    return ranked.select(
        "basket_id",
        "rank",
        "component",
        component_label(F.col("component")).alias("name"),
        "delta",
        "sigma",
        sigma_text(F.col("sigma")).alias("sigma_text"),
    )


def _rules_frame(index: DataFrame, scores: DataFrame) -> DataFrame:
    """Index rows joined with that week's pivoted scores and presence flags."""
    wide = pivot_scores(scores)
    return index.select("basket_id", "week", "index").join(wide, ["basket_id", "week"], "left")


def containment(index: DataFrame, scores: DataFrame) -> DataFrame:
    """basket_id, week, fires, calm_channels."""
    d = _rules_frame(index, scores)
    top = F.greatest(*[F.col(c) for c in config.COMPONENTS])
    fires = F.coalesce((F.col("index") < 50) & (top > 90), F.lit(False))
    calm = F.array_compact(
        F.array(
            F.when(F.col("volatility") < 35, F.lit("volatility")),
            F.when(F.col("crowding") < 35, F.lit("crowding")),
            F.when(F.col("narrative") < 20, F.lit("narrative")),
        )
    )
    return d.select(
        "basket_id", "week", fires.alias("fires"), F.when(fires, calm).otherwise(F.array().cast("array<string>")).alias("calm_channels")
    )


def _present_in_basket(c: str) -> Column:
    return F.coalesce(F.max(F.col(f"has_{c}")).over(Window.partitionBy("basket_id")), F.lit(False))


def sector_callout(index: DataFrame, scores: DataFrame) -> DataFrame:
    """basket_id, week, fires: calm macro with a hot sector component."""
    d = _rules_frame(index, scores)
    present = _present_in_basket("macro_liquidity") & _present_in_basket("capital_flow") & _present_in_basket("revenue_reality")
    hot = (F.col("macro_liquidity") < 35) & ((F.col("capital_flow") > 60) | (F.col("revenue_reality") > 60))
    return d.select("basket_id", "week", (present & F.coalesce(hot, F.lit(False))).alias("fires"))


def stress_triggers(index: DataFrame, scores: DataFrame) -> DataFrame:
    """basket_id, week, triggers: codes 1..6 of the stress conditions not yet met."""
    wide = pivot_scores(scores)
    wc = Window.partitionBy("basket_id").orderBy("week")
    crowd_low_3 = F.max(F.col("crowding") <= 50).over(past_rows(wc, 3))
    cf = F.col("capital_flow")
    d1 = F.coalesce(F.lag(cf, 1).over(wc) - F.lag(cf, 2).over(wc), F.lit(0.0))
    d2 = F.coalesce(cf - F.lag(cf, 1).over(wc), F.lit(0.0))
    comp = wide.select("basket_id", "week", *[F.col(c) for c in config.COMPONENTS], *[F.col(f"has_{c}") for c in config.COMPONENTS],
                       F.coalesce(crowd_low_3, F.lit(False)).alias("_crowd3"), (d1 + d2).alias("_cf_trend"))
    wi = Window.partitionBy("basket_id").orderBy("week")
    idx = index.select(
        "basket_id",
        "week",
        "index",
        F.row_number().over(wi).alias("_n"),
        (F.col("index") - F.lag("index", 3).over(wi)).alias("_rise3"),
    )
    d = idx.join(comp, ["basket_id", "week"], "left")

    def absent(c: str) -> Column:
        return ~F.coalesce(F.col(f"has_{c}"), F.lit(False))

    conds = [
        absent("crowding") | (F.col("crowding") < 50) | F.col("_crowd3"),
        absent("volatility") | (F.col("volatility") < 55),
        absent("narrative") | (F.col("narrative") < 30),
        absent("capital_flow") | (F.col("capital_flow") < 75) | (F.col("_cf_trend") <= 0),
        (F.col("_n") >= 4) & (F.col("_rise3") < 15),
        absent("revenue_reality") | (F.col("revenue_reality") < 70),
    ]
    triggers = F.array_compact(F.array(*[F.when(c, F.lit(i)) for i, c in enumerate(conds, 1)]))
    return d.select("basket_id", "week", triggers.alias("triggers"))


def explanation(index: DataFrame, scores: DataFrame, movers: DataFrame, summ: DataFrame) -> DataFrame:
    """One record per basket at its latest index week: movers, rules, labelled scores."""
    last = index.groupBy("basket_id").agg(F.max("week").alias("week"))
    cont = containment(index, scores).join(last, ["basket_id", "week"], "left_semi")
    call = sector_callout(index, scores).join(last, ["basket_id", "week"], "left_semi")
    trig = stress_triggers(index, scores).join(last, ["basket_id", "week"], "left_semi")
    mv = movers.groupBy("basket_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "name", "delta", "sigma", "sigma_text"))).alias("_m")
    )
    mv = mv.select(
        "basket_id",
        F.transform(
            "_m", lambda m: F.struct(m["name"].alias("name"), m["delta"].alias("delta"), m["sigma"].alias("sigma"), m["sigma_text"].alias("sigma_text"))
        ).alias("movers"),
    )
    empty_movers = F.array().cast("array<struct<name:string,delta:double,sigma:double,sigma_text:string>>")
    j = (
        last.join(mv, "basket_id", "left")
        .join(cont, ["basket_id", "week"], "left")
        .join(call.withColumnRenamed("fires", "callout"), ["basket_id", "week"], "left")
        .join(trig, ["basket_id", "week"], "left")
        .join(summ.select("basket_id", F.col("components").alias("scores")), "basket_id", "left")
    )
    return j.select(
        "basket_id",
        "week",
        F.coalesce(F.col("movers"), empty_movers).alias("movers"),
        F.col("fires").alias("containment"),
        "calm_channels",
        "callout",
        "triggers",
        "scores",
    )


def trend_profile(
    index: DataFrame,
    scores: DataFrame,
    width: int = config.PROFILE_WIDTH,
    rows: int = config.PROFILE_ROWS,
    levels: int = config.PROFILE_LEVELS,
) -> DataFrame:
    """basket_id, series, seq, week, level: a 0..9 profile of the last 60 rows."""
    series = index.select("basket_id", F.lit("index").alias("series"), "week", F.col("index").alias("v")).unionByName(
        scores.select("basket_id", F.col("component").alias("series"), "week", F.col("score").alias("v"))
    )
    key = Window.partitionBy("basket_id", "series")
    recent = series.withColumn("_r", F.row_number().over(key.orderBy(F.col("week").desc()))).filter(F.col("_r") <= rows)
    vals = recent.filter(F.col("v").isNotNull())
    vals = vals.withColumn("_p", F.row_number().over(key.orderBy("week")) - 1).withColumn("_n", F.count(F.lit(1)).over(key))
    step = F.when(F.col("_n") > width, F.greatest(F.floor(F.col("_n") / width), F.lit(1))).otherwise(F.lit(1))
    kept = vals.filter(F.col("_p") % step == 0)
    lo, hi = F.min("v").over(key), F.max("v").over(key)
    level = F.when(hi == lo, F.lit(0)).otherwise(F.floor(F.try_divide(F.col("v") - lo, hi - lo) * levels))
    kept = kept.withColumn("level", level.cast("int"))
    return kept.select("basket_id", "series", F.row_number().over(key.orderBy("week")).cast("int").alias("seq"), "week", "level")
