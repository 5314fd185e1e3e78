"""Backtest of the weekly index against stress days of the basket itself.

Stress days: the 63-row drawdown of the cumulative basket return is at
or below its whole-history 10% quantile.  A stress day is matched by the
latest signal (index at or above a threshold) among the 30 index rows up
to it: a windowed max over index rows, then an as-of carry from index
rows onto event days (index rows first on ties), all per basket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stressline import config
from stressline.functions.columns import ffill, past_rows


def cumulative_return(market: DataFrame) -> DataFrame:
    """basket_id, date, growth: running product of (1 + r), NULL r counting 0."""
    w = Window.partitionBy("basket_id").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    g = F.product(F.lit(1.0) + F.coalesce(F.col("ai_returns"), F.lit(0.0))).over(w)
    return market.select("basket_id", "date", g.alias("growth"))


def stress_events(
    growth: DataFrame,
    n: int = config.DRAWDOWN_WINDOW,
    min_rows: int = config.DRAWDOWN_MIN_ROWS,
    q: float = config.EVENT_QUANTILE,
) -> DataFrame:
    """basket_id, date, drawdown, is_event."""
    w = past_rows(Window.partitionBy("basket_id").orderBy("date"), n)
    dd = F.when(F.count(F.lit(1)).over(w) >= min_rows, F.try_divide(F.col("growth"), F.max("growth").over(w)) - 1)
    d = growth.withColumn("drawdown", dd)
    d = d.withColumn("_q", F.percentile(F.col("drawdown"), F.lit(q)).over(Window.partitionBy("basket_id")))
    return d.select("basket_id", "date", "drawdown", F.coalesce(F.col("drawdown") <= F.col("_q"), F.lit(False)).alias("is_event"))


def _with_thresholds(index: DataFrame, thresholds: tuple[float, ...] | None) -> DataFrame:
    if thresholds is None:
        return index
    return index.withColumn("threshold", F.explode(F.array(*[F.lit(float(t)) for t in thresholds])))


def event_signal_match(
    index: DataFrame,
    events: DataFrame,
    threshold: float = config.SIGNAL_THRESHOLD,
    lookback: int = config.SIGNAL_LOOKBACK_ROWS,
    thresholds: tuple[float, ...] | None = None,
) -> DataFrame:
    """basket_id, [threshold,] date, hit, signal_week, lead_days per event day.

    With ``thresholds`` the match runs for every threshold at once (rows
    are replicated per threshold, never paired with other rows).
    """
    idx = _with_thresholds(index.select("basket_id", "week", "index"), thresholds)
    keys = ["basket_id"] + (["threshold"] if thresholds is not None else [])
    thr = F.col("threshold") if thresholds is not None else F.lit(float(threshold))
    w_rows = past_rows(Window.partitionBy(*keys).orderBy("week"), lookback)
    idx = idx.withColumn("_sig", F.max(F.when(F.col("index") >= thr, F.col("week"))).over(w_rows))
    ix = idx.select(*keys, F.col("week").alias("t"), F.lit(0).alias("kind"), F.struct(F.col("_sig").alias("s")).alias("m"))
    ev = events.filter("is_event").select("basket_id", F.col("date").alias("t"))
    if thresholds is not None:
        ev = _with_thresholds(ev, thresholds)
    ev = ev.select(*keys, "t", F.lit(1).alias("kind"), F.lit(None).cast("struct<s:date>").alias("m"))
    w = Window.partitionBy(*keys).orderBy("t", "kind")
    u = ix.unionByName(ev).withColumn("_carried", ffill(F.col("m"), w))
    sig = F.col("_carried.s")
    return u.filter(F.col("kind") == 1).select(
        *keys,
        F.col("t").alias("date"),
        sig.isNotNull().alias("hit"),
        sig.alias("signal_week"),
        F.datediff(F.col("t"), sig).cast("bigint").alias("lead_days"),
    )


def signal_metrics(
    index: DataFrame,
    events: DataFrame,
    threshold: float = config.SIGNAL_THRESHOLD,
    lookback: int = config.SIGNAL_LOOKBACK_ROWS,
    thresholds: tuple[float, ...] | None = None,
) -> DataFrame:
    """basket_id, [threshold,] hits, events, signals, precision, recall, avg_lead_days.

    precision = hits / max(signals, 1) (event days over signal weeks, so it
    can exceed 1); recall = hits / events; with no event day both are 0.
    """
    keys = ["basket_id"] + (["threshold"] if thresholds is not None else [])
    matches = event_signal_match(index, events, threshold, lookback, thresholds)
    m = matches.groupBy(*keys).agg(
        F.count_if("hit").cast("bigint").alias("hits"),
        F.count(F.lit(1)).cast("bigint").alias("events"),
        F.avg(F.when(F.col("hit"), F.col("lead_days"))).alias("avg_lead_days"),
    )
    idx = _with_thresholds(index.select("basket_id", "index"), thresholds)
    thr = F.col("threshold") if thresholds is not None else F.lit(float(threshold))
    s = idx.groupBy(*keys).agg(F.count_if(F.col("index") >= thr).cast("bigint").alias("signals"))
    j = s.join(m, keys, "left")
    hits = F.coalesce(F.col("hits"), F.lit(0).cast("bigint"))
    evs = F.coalesce(F.col("events"), F.lit(0).cast("bigint"))
    precision = F.when(evs == 0, F.lit(0.0)).otherwise(hits / F.greatest(F.col("signals"), F.lit(1)))
    recall = F.when(evs == 0, F.lit(0.0)).otherwise(hits / evs)
    return j.select(
        *keys,
        hits.alias("hits"),
        evs.alias("events"),
        "signals",
        precision.cast("double").alias("precision"),
        recall.cast("double").alias("recall"),
        F.when(evs > 0, F.col("avg_lead_days")).alias("avg_lead_days"),
    )


def threshold_sweep(index: DataFrame, events: DataFrame, thresholds: tuple[float, ...] = config.SWEEP_THRESHOLDS) -> DataFrame:
    """signal_metrics of every basket at every threshold (50, 55, ..., 90)."""
    return signal_metrics(index, events, thresholds=thresholds)


def signal_significance(
    index: DataFrame,
    events: DataFrame,
    threshold: float = config.SIGNAL_THRESHOLD,
    lookback: int = config.SIGNAL_LOOKBACK_ROWS,
) -> DataFrame:
    """basket_id, n_shifts, recall, chance_recall, p_value: is the index better than chance?

    The backtest is repeated with the index moved around the basket's weeks by every
    possible number of rows.  ``p_value`` is the share of these shifts, none included,
    that find at least as many stress days.  A week is known by how many rows back,
    around the end if need be, the last signal lies, so a shift only looks at another
    place of that list.  Work per basket is its weeks squared.
    """
    basket = Window.partitionBy("basket_id")
    by_week = basket.orderBy("week")
    weeks = index.select("basket_id", "week", (F.row_number().over(by_week) - 1).alias("place"), F.count(F.lit(1)).over(basket).alias("n"), (F.col("index") >= threshold).alias("signal"))
    signal = F.max(F.when(F.col("signal"), F.col("place")))
    weeks = weeks.withColumn("since", F.col("place") - F.coalesce(signal.over(by_week), signal.over(basket) - F.col("n")))
    lists = F.sort_array(F.collect_list(F.struct("place", "week", "since")))
    rows = weeks.groupBy("basket_id", "n").agg(lists["week"].alias("weeks"), lists["since"].alias("since"))

    days = events.filter("is_event").select("basket_id", "date")
    # Rows of the index up to the day, of which the last few count.
    upto = F.size(F.filter("weeks", lambda week: week <= F.col("date")))
    placed = days.join(rows.select("basket_id", "weeks"), "basket_id").groupBy("basket_id", upto.alias("upto")).agg(F.count(F.lit(1)).alias("days"))
    moved = placed.join(rows.select("basket_id", "n", "since"), "basket_id").select("basket_id", "n", "upto", "days", F.posexplode("since").alias("at", "since"))
    found = moved.filter(F.col("since") < F.least(F.lit(lookback), F.col("upto")))
    hits = found.groupBy("basket_id", F.pmod(F.col("at") + 1 - F.col("upto"), F.col("n")).alias("shift")).agg(F.sum("days").alias("hits"))
    hits = hits.groupBy("basket_id").agg(F.max(F.when(F.col("shift") == 0, F.col("hits"))).alias("own"), F.sum("hits").alias("total"), F.collect_list("hits").alias("all"))

    joined = days.groupBy("basket_id").agg(F.count(F.lit(1)).alias("events")).join(rows.select("basket_id", "n"), "basket_id").join(hits, "basket_id", "left")
    return joined.select(
        "basket_id",
        F.col("n").alias("n_shifts"),
        (F.coalesce("own", F.lit(0)) / F.col("events")).alias("recall"),
        (F.coalesce("total", F.lit(0)) / F.col("events") / F.col("n")).alias("chance_recall"),
        F.when(F.col("own").isNull(), 1.0).otherwise(F.size(F.filter("all", lambda h: h >= F.col("own"))) / F.col("n")).alias("p_value"),
    )
