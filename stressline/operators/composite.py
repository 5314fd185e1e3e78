"""The weekly stress index: weighted composite, band, regime and follow-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stressline import config
from stressline.functions.labels import interpretation_of, regime_of


def weighted_components(weights: DataFrame) -> DataFrame:
    """component, weight of weight rows naming one of the ten components."""
    return weights.filter(F.col("component").isin(*config.COMPONENTS)).select("component", F.col("weight").cast("double"))


def _weighted_scores(scores: DataFrame, weights: DataFrame) -> DataFrame:
    w = weighted_components(weights)
    return scores.join(w, "component", "left").withColumn("_weighted", F.col("weight").isNotNull())


def composite(scores: DataFrame, weights: DataFrame) -> DataFrame:
    """basket_id, week, index, n_present, band_s per component week.

    index = sum(weight * score) / sum(weight) over the weighted components
    with a score that week (NULL if none, 0 if their weights sum to 0);
    band_s is the unweighted sample deviation of those same scores, zero
    weights included (NULL below two).  One aggregation per week.
    """
    d = _weighted_scores(scores, weights)
    present = F.col("_weighted") & F.col("score").isNotNull()
    g = d.groupBy("basket_id", "week").agg(
        F.sum(F.when(present, F.col("weight") * F.col("score"))).alias("_ws"),
        F.sum(F.when(present, F.col("weight"))).alias("_w"),
        F.count_if(present).cast("int").alias("n_present"),
        F.stddev_samp(F.when(present, F.col("score"))).alias("band_s"),
    )
    index = F.when(F.col("n_present") == 0, None).when(F.col("_w") == 0, F.lit(0.0)).otherwise(F.try_divide("_ws", "_w"))
    return g.select("basket_id", "week", index.alias("index"), "n_present", "band_s")


def weighted_composite(comp: DataFrame) -> DataFrame:
    return comp.select("basket_id", "week", "index", "n_present")


def composite_band(comp: DataFrame) -> DataFrame:
    """basket_id, week, index, band_lower, band_upper (floored at 0, capped at 100)."""
    ok = F.col("band_s").isNotNull() & F.col("index").isNotNull()
    lower = F.when(ok, F.greatest(F.col("index") - F.col("band_s"), F.lit(0.0)))
    upper = F.when(ok, F.least(F.col("index") + F.col("band_s"), F.lit(100.0)))
    return comp.select("basket_id", "week", "index", lower.alias("band_lower"), upper.alias("band_upper"))


def regime_label(comp: DataFrame) -> DataFrame:
    """basket_id, week, regime, interpretation for weeks with an index."""
    d = comp.filter(F.col("index").isNotNull()).withColumn("regime", regime_of(F.col("index")))
    return d.select("basket_id", "week", "regime", interpretation_of(F.col("regime")).alias("interpretation"))


def stress_index(comp: DataFrame) -> DataFrame:
    """basket_id, week, index, band_lower, band_upper, regime; weeks with an index only."""
    band = composite_band(comp).filter(F.col("index").isNotNull())
    return band.withColumn("regime", regime_of(F.col("index")))


def component_contribution(index: DataFrame, scores: DataFrame, weights: DataFrame) -> DataFrame:
    """basket_id, week, component, share, contribution of weighted components.

    share = weight / (sum of present weights), 0 if that sum is 0;
    contribution = share * score, so a week's contributions add to its index.
    """
    d = _weighted_scores(scores, weights).filter(F.col("_weighted") & F.col("score").isNotNull())
    d = d.join(index.select("basket_id", "week"), ["basket_id", "week"], "left_semi")
    total = F.sum("weight").over(Window.partitionBy("basket_id", "week"))
    share = F.when(total == 0, F.lit(0.0)).otherwise(F.try_divide(F.col("weight"), total))
    d = d.withColumn("share", share)
    return d.select("basket_id", "week", "component", "share", (F.col("share") * F.col("score")).alias("contribution"))


def regime_transitions(index: DataFrame) -> DataFrame:
    """basket_id, week, from_regime, to_regime, prev_index, index where the regime changes."""
    w = Window.partitionBy("basket_id").orderBy("week")
    d = index.select(
        "basket_id",
        "week",
        F.lag("regime").over(w).alias("from_regime"),
        F.col("regime").alias("to_regime"),
        F.lag("index").over(w).alias("prev_index"),
        "index",
    )
    return d.filter(F.col("from_regime").isNotNull() & (F.col("from_regime") != F.col("to_regime")))


def regime_counts(index: DataFrame) -> DataFrame:
    """week, regime, baskets, mean_index over all baskets."""
    return index.groupBy("week", "regime").agg(
        F.count(F.lit(1)).cast("bigint").alias("baskets"), F.avg("index").alias("mean_index")
    )
