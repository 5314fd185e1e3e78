"""What followed: stress spreading between components, and returns after each regime.

Both look ahead in time with windows over one series per basket, so that events
find what came next without being joined to each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stressline import config


def onsets(scores: DataFrame, threshold: float = config.SIGNAL_THRESHOLD) -> DataFrame:
    """basket_id, week, component, onset: whether the score reaches the threshold after a row below it.

    A missing score, or none before, counts as below.
    """
    high = F.coalesce(F.col("score") >= threshold, F.lit(False))
    before = F.lag(high, 1, False).over(Window.partitionBy("basket_id", "component").orderBy("week"))
    return scores.select("basket_id", "week", "component", (high & ~before).alias("onset"))


def stress_propagation(scores: DataFrame, weeks: int = config.OUTCOME_WEEKS, threshold: float = config.SIGNAL_THRESHOLD) -> DataFrame:
    """How often stress starting in ``source`` is followed by stress starting in ``target``.

    One row per basket and ordered pair of components: n_onsets, n_followed (those
    after which the target starts within ``weeks``, the same week not counting),
    follow_rate, mean_lag_weeks to the first such start, and base_rate, the share of
    all weeks that the target follows.  Each week looks up the next start of every
    component in one window, so the rows grow with weeks times components.
    """
    started = F.collect_set(F.when(F.col("onset"), F.col("component")))
    by_week = onsets(scores, threshold).groupBy("basket_id", "week").agg(started.alias("started"))
    later = Window.partitionBy("basket_id").orderBy("week").rowsBetween(1, Window.unboundedFollowing)
    next_start = lambda c: F.min(F.when(F.array_contains("started", c), F.col("week"))).over(later)
    ahead = by_week.select("basket_id", "week", "started", *(next_start(c).alias(c) for c in config.COMPONENTS))
    targets = ahead.select("basket_id", "week", "started", F.explode(F.array(*(F.struct(F.lit(c).alias("target"), F.col(c).alias("next")) for c in config.COMPONENTS))).alias("t"))
    lag = F.datediff("t.next", "week") / 7
    targets = targets.select("basket_id", "started", "t.target", F.when(lag <= weeks, lag).alias("lag"))

    base = targets.groupBy("basket_id", "target").agg((F.count("lag") / F.count(F.lit(1))).alias("base_rate"))
    pairs = base.select("*", F.explode(F.array(*map(F.lit, config.COMPONENTS))).alias("source")).filter("source <> target")
    followed = targets.select("basket_id", "target", "lag", F.explode("started").alias("source")).groupBy("basket_id", "source", "target").agg(
        F.count(F.lit(1)).alias("n"), F.count("lag").alias("followed"), F.avg("lag").alias("mean_lag_weeks")
    )
    joined = pairs.join(followed, ["basket_id", "source", "target"], "left")
    return joined.select(
        "basket_id",
        "source",
        "target",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n_onsets"),
        F.coalesce("followed", F.lit(0)).cast("bigint").alias("n_followed"),
        (F.col("followed") / F.col("n")).alias("follow_rate"),
        "mean_lag_weeks",
        "base_rate",
    )


def regime_outcomes(index: DataFrame, growth: DataFrame, weeks: int = config.OUTCOME_WEEKS) -> DataFrame:
    """Returns and deepest losses in the ``weeks`` after weeks of each regime.

    A week is complete if the basket has growth to start from, dates in the period
    after it and a date at or past the period's end.  Its return runs from the latest
    growth up to the week to the last of the period, and its loss to the lowest, 0 if
    that is no loss.  One row per basket and regime: n_weeks, n_complete, mean_return,
    mean_loss and worst_loss over complete weeks.
    """
    days = 7 * weeks
    dated = growth.select("basket_id", F.unix_date("date").alias("day"), "growth", F.lit(None).cast("string").alias("regime"))
    asked = index.select("basket_id", F.unix_date("week").alias("day"), F.lit(None).cast("double").alias("growth"), "regime")
    basket = Window.partitionBy("basket_id")
    order = basket.orderBy("day")
    after = order.rangeBetween(1, days)
    seen = dated.unionAll(asked).select(
        "basket_id",
        "regime",
        F.last("growth", ignorenulls=True).over(order.rangeBetween(Window.unboundedPreceding, Window.currentRow)).alias("start"),
        F.last("growth", ignorenulls=True).over(after).alias("end"),
        F.min("growth").over(after).alias("lowest"),
        (F.max(F.when(F.col("growth").isNotNull(), F.col("day"))).over(basket) >= F.col("day") + days).alias("over"),
    )
    complete = F.col("over") & (F.col("start") != 0) & F.col("end").isNotNull()
    since_start = lambda value: F.when(complete, F.try_divide(F.col(value), F.col("start")) - 1)
    rows = seen.filter(F.col("regime").isNotNull()).select("basket_id", "regime", since_start("end").alias("gain"), F.least(since_start("lowest"), F.when(complete, 0.0)).alias("loss"))
    return rows.groupBy("basket_id", "regime").agg(
        F.count(F.lit(1)).alias("n_weeks"),
        F.count("gain").alias("n_complete"),
        F.avg("gain").alias("mean_return"),
        F.avg("loss").alias("mean_loss"),
        F.min("loss").alias("worst_loss"),
    )
