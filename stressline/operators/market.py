"""Daily market features per basket: momentum, volatility, relative strength.

All windows run over a basket's per-date series, partitioned by basket.
Two calendars are in play: momentum and acceleration use every calendar
date, while volatility and relative strength use only return dates (dates
where some loaded ticker has a return).  The return-date windows are
partitioned by (basket_id, is_return_date), which the basket partitioning
already satisfies, so both calendars share one shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stressline import config
from stressline.functions.columns import ffill, past_rows


def _by_calendar() -> Window:
    return Window.partitionBy("basket_id").orderBy("date")


def _by_return_date() -> Window:
    return Window.partitionBy("basket_id", "is_return_date").orderBy("date")


def momentum(xs: DataFrame, n: int = config.MARKET_WINDOW) -> DataFrame:
    """basket_id, date, momentum, acceleration over the full calendar.

    p is the mean member price carried forward over gaps; momentum is p over
    p ``n`` rows earlier, minus one (NULL if the earlier is 0); acceleration
    is momentum minus momentum ``n`` rows earlier.
    """
    w = _by_calendar()
    base = xs.filter("has_member").withColumn("_p", ffill(F.col("member_price"), w))
    base = base.withColumn("momentum", F.try_divide(F.col("_p"), F.lag("_p", n).over(w)) - 1)
    base = base.withColumn("acceleration", F.col("momentum") - F.lag("momentum", n).over(w))
    return base.select("basket_id", "date", "momentum", "acceleration")


def _full_window(x, w, n: int):
    """``f`` of the last ``n`` rows only when all of them are non-NULL."""
    return F.count(x).over(past_rows(w, n)) == n


def realized_volatility(xs: DataFrame, n: int = config.MARKET_WINDOW) -> DataFrame:
    """basket_id, date, volatility, vol_of_vol on return dates.

    volatility is the sample deviation of the last ``n`` basket returns times
    sqrt(252); vol_of_vol the sample deviation of the last ``n`` volatilities.
    Both need all ``n`` values present.
    """
    w = _by_return_date()
    x = F.col("member_return")
    base = xs.filter("is_return_date")
    vol = F.when(_full_window(x, w, n), F.stddev_samp(x).over(past_rows(w, n)) * math.sqrt(config.TRADING_DAYS_PER_YEAR))
    base = base.withColumn("volatility", vol)
    v = F.col("volatility")
    base = base.withColumn("vol_of_vol", F.when(_full_window(v, w, n), F.stddev_samp(v).over(past_rows(w, n))))
    return base.select("basket_id", "date", "volatility", "vol_of_vol")


def relative_strength(xs: DataFrame, n: int = config.MARKET_WINDOW) -> DataFrame:
    """basket_id, date, relative_strength on return dates.

    The sum over the last ``n`` return dates of basket return minus
    benchmark return, all ``n`` differences present.
    """
    w = _by_return_date()
    d = F.col("member_return") - F.col("bench_return")
    base = xs.filter("is_return_date").withColumn("_d", d)
    rs = F.when(_full_window(F.col("_d"), w, n), F.sum("_d").over(past_rows(w, n)))
    return base.select("basket_id", "date", rs.alias("relative_strength"))


def market_features(xs: DataFrame, n: int = config.MARKET_WINDOW) -> DataFrame:
    """The whole daily market-feature table, one row per calendar date.

    Only baskets with at least one available member have rows.  Columns:
    ai_relative_strength, ai_price_acceleration, ai_volatility,
    ai_vol_of_vol, ai_returns, bench_returns; each NULL on dates where its
    source series has no row.  Computed in one pass over the cross-section.
    """
    wc = _by_calendar()
    wr = _by_return_date()
    base = xs.filter("has_member")
    base = base.withColumn("_p", ffill(F.col("member_price"), wc))
    base = base.withColumn("_mom", F.try_divide(F.col("_p"), F.lag("_p", n).over(wc)) - 1)
    base = base.withColumn("_acc", F.col("_mom") - F.lag("_mom", n).over(wc))
    ret_date = F.col("is_return_date")
    x = F.col("member_return")
    base = base.withColumn(
        "_vol",
        F.when(
            ret_date & _full_window(x, wr, n),
            F.stddev_samp(x).over(past_rows(wr, n)) * math.sqrt(config.TRADING_DAYS_PER_YEAR),
        ),
    )
    v = F.col("_vol")
    base = base.withColumn("_vov", F.when(ret_date & _full_window(v, wr, n), F.stddev_samp(v).over(past_rows(wr, n))))
    base = base.withColumn("_d", F.when(ret_date, F.col("member_return") - F.col("bench_return")))
    base = base.withColumn("_rs", F.when(ret_date & _full_window(F.col("_d"), wr, n), F.sum("_d").over(past_rows(wr, n))))
    return base.select(
        "basket_id",
        "date",
        F.col("_rs").alias("ai_relative_strength"),
        F.col("_acc").alias("ai_price_acceleration"),
        F.col("_vol").alias("ai_volatility"),
        F.col("_vov").alias("ai_vol_of_vol"),
        F.col("member_return").alias("ai_returns"),
        F.when(ret_date, F.col("bench_return")).alias("bench_returns"),
    )
