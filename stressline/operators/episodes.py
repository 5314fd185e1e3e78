"""Past weeks that looked like the present."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stressline import config


def similar_episodes(index: DataFrame, scores: DataFrame, n: int = config.EPISODES, weeks: int = config.OUTCOME_WEEKS, shared: int = config.EPISODE_COMPONENTS) -> DataFrame:
    """The ``n`` past weeks, of any basket, whose component scores were nearest to each basket's latest.

    Columns: basket_id, rank, like_basket, like_week, distance, index_then, index_after.
    ``distance`` is the root mean square difference over the components that both weeks
    have, at least ``shared``.  Weeks end ``weeks`` before the latest one, and
    ``index_after`` is the index as long after the match.  Each basket and year gives
    its nearest week only; ties go to the later week, then the smaller basket_id.

    The latest weeks, one short row per basket, are sent to the tasks that hold the
    baskets' histories.  There every pair of weeks leaves no more than the least distance
    per basket and year; the weeks themselves are looked up for the nearest years alone.
    """
    days = 7 * weeks
    score = lambda c: F.max(F.when(F.col("component") == c, F.col("score"))).alias(c)
    history = index.select("basket_id", "week", "index").join(scores.groupBy("basket_id", "week").agg(*map(score, config.COMPONENTS)), ["basket_id", "week"])
    basket = Window.partitionBy("basket_id")
    history = history.withColumn("day", F.unix_date("week")).select(
        "*",
        F.year("week").alias("year"),
        F.max("index").over(basket.orderBy("day").rangeBetween(days, days)).alias("after"),
        F.max("day").over(basket).alias("last"),
    )
    # Missing scores become factors of 0: without NULLs a pair costs a few multiplications.
    history = history.withColumns({f"has_{c}": F.col(c).isNotNull().cast("double") for c in config.COMPONENTS})
    history = history.withColumns({c: F.coalesce(c, F.lit(0.0)) for c in config.COMPONENTS})
    now = history.filter("day = last").select(F.col("basket_id").alias("of"), F.col("day").alias("now"), *(F.col(p + c).alias(f"now_{p}{c}") for c in config.COMPONENTS for p in ("", "has_")))

    both = {c: F.col(f"has_{c}") * F.col(f"now_has_{c}") for c in config.COMPONENTS}
    total = sum((has * (F.col(c) - F.col(f"now_{c}")) * (F.col(c) - F.col(f"now_{c}")) for c, has in both.items()), F.lit(0.0))
    known = sum(both.values(), F.lit(0.0))
    past, distance = F.col("day") <= F.col("now") - days, F.sqrt(total / known)
    least = history.repartition("basket_id").join(F.broadcast(now), past).filter(known >= shared).groupBy("of", "basket_id", "year").agg(F.min(distance).alias("least"))
    # Years at equal distance all stay, as their weeks decide between them.
    near = least.withColumn("place", F.rank().over(Window.partitionBy("of").orderBy("least"))).filter(F.col("place") <= n)
    pairs = near.select("of", "basket_id", "year").join(now, "of").join(history, ["basket_id", "year"]).filter(past & (known >= shared))
    match = F.struct(distance.alias("distance"), (-F.col("day")).alias("recent"), "week", "index", "after")
    nearest = pairs.groupBy("of", "basket_id", "year").agg(F.min(match).alias("m"))
    order = Window.partitionBy("of").orderBy("m.distance", "m.recent", "basket_id")
    return nearest.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n).select(
        F.col("of").alias("basket_id"),
        "rank",
        F.col("basket_id").alias("like_basket"),
        F.col("m.week").alias("like_week"),
        "m.distance",
        F.col("m.index").alias("index_then"),
        F.col("m.after").alias("index_after"),
    )
