"""The index under other settings, and of baskets that lack one member."""

from __future__ import annotations

import dataclasses
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stressline.operators import basket_days, baskets, panel
from stressline.plans.monitor import Monitor, Params
from stressline.sources import prices

# Stages that no basket definition changes, as long as the same tickers are listed.
OF_TICKERS = ("listed_closes", "macro_rows", "filing_zscores")


@dataclass(frozen=True)
class Setting:
    """One choice of the user: model parameters, and whether all weights are equal."""

    params: Params = Params()
    equal_weights: bool = False


SETTINGS = {
    "default": Setting(),
    "window_1y": Setting(Params(score_window=52)),
    "window_3y": Setting(Params(score_window=156)),
    "wide_clip": Setting(Params(q_low=0.01, q_high=0.99)),
    "filings_8": Setting(Params(filings_per_ticker=8)),
    "equal_weights": Setting(equal_weights=True),
}


def _stored(monitor: Monitor, *names: str) -> None:
    """Write stages that several runs read, so that none works them out again."""
    for name in names:
        stage = getattr(monitor, name)
        setattr(monitor, name, monitor._stage(name, lambda: stage))


def settings_comparison(monitor: Monitor, settings: Mapping[str, Setting] = SETTINGS) -> DataFrame:
    """setting, basket_id, week, index, regime, shift for the index rows of every setting.

    ``shift`` is the index less that of the unchanged settings, NULL where these
    have none.  Settings share every stage that they don't change: all read the same
    daily features, those with equal numbers of filings also the weekly inputs, and
    those with equal scoring parameters the scores.
    """
    _stored(monitor, "divergence_weekly", "macro_weekly")
    panels: dict[int, Monitor] = {}
    scored: dict[Params, Monitor] = {}

    def run_of(params: Params) -> Monitor:
        if params.filings_per_ticker not in panels:
            panel = dataclasses.replace(monitor, params=params).with_stages_of(monitor, "market_weekly", "divergence_weekly", "macro_weekly", "lookup", "eligible")
            _stored(panel, "feature_panel")
            panels[params.filings_per_ticker] = panel
        if params not in scored:
            scored[params] = dataclasses.replace(monitor, params=params).with_stages_of(panels[params.filings_per_ticker], "feature_panel")
        return scored[params]

    def index_of(setting: Setting) -> DataFrame:
        run = run_of(setting.params)
        if setting.equal_weights:
            weights = monitor.inputs.component_weights.withColumn("weight", F.lit(1.0))
            run = dataclasses.replace(run, inputs=monitor.inputs.with_table("component_weights", weights)).with_stages_of(run, "scores")
        return run.index

    rows = [index_of(s).select(F.lit(name).alias("setting"), "basket_id", "week", "index", "regime") for name, s in settings.items()]
    usual = index_of(Setting()).select("basket_id", "week", F.col("index").alias("_usual"))
    joined = reduce(DataFrame.unionAll, rows).join(usual, ["basket_id", "week"], "left")
    return joined.select("setting", "basket_id", "week", "index", "regime", (F.col("index") - F.col("_usual")).alias("shift"))


def without_late_bars(monitor: Monitor, cutoff: Column) -> Monitor:
    """The same run from the bars loaded by ``cutoff`` alone.

    Only the bars differ: downloads, macro values and filings are shared.  The closes and
    the daily figures of both runs are formed side by side, so that bars are sent once and
    so are each basket's closes.
    """
    bars = monitor.inputs.price_bars
    early = dataclasses.replace(monitor, inputs=monitor.inputs.with_table("price_bars", bars.filter(F.col("loaded_at") <= cutoff)))
    early.with_stages_of(monitor, "csv", "universe", "large_baskets", "macro_rows", "filing_zscores", "narrative")
    closes = monitor._stage("closes_by_cutoff", lambda: prices.closes_by_cutoff(monitor.listed_bars, monitor.csv.rows, cutoff).sortWithinPartitions("ticker", "date"))
    monitor.listed_closes = closes.select("ticker", "date", "close")
    early.listed_closes = closes.filter("in_time").select("ticker", "date", F.when(F.col("revised"), F.col("close_before")).otherwise(F.col("close")).alias("close"))
    # Baskets too large for one task are spread over many by each run.
    if monitor.large_baskets is None:
        of_baskets = closes.join(panel.listed_tickers(monitor.universe), "ticker")
        days = monitor._stage("days_by_cutoff", lambda: basket_days.basket_days_by_cutoff(of_baskets))
        monitor.xs, early.xs = (days.filter(F.col("in_time") == in_time).drop("in_time") for in_time in (False, True))
    return early


def without_each_ticker(entries: DataFrame, removed: DataFrame) -> DataFrame:
    """Basket entries of one basket per row of ``removed``, lacking that row's ticker.

    The new baskets are named by a struct of their basket and the ticker they lack.
    """
    rows = entries.join(removed.select("basket_id", F.col("ticker").alias("without")), "basket_id")
    rows = rows.filter(~prices.clean_ticker(F.col("ticker")).eqNullSafe(F.col("without")))
    return rows.withColumn("basket_id", F.struct("basket_id", "without")).drop("without")


def _days_without(monitor: Monitor, reduced: Monitor) -> DataFrame:
    """The cross-section of every reduced basket, formed where its whole basket's closes lie."""
    if monitor.large_baskets is None:
        return basket_days.basket_days(monitor.basket_closes, each_without=True)
    small = basket_days.basket_days(monitor.basket_closes.join(monitor.large_baskets, "basket_id", "left_anti"), each_without=True)
    large = monitor.large_baskets.withColumnRenamed("basket_id", "large")
    closes = reduced.basket_closes.join(large, F.col("basket_id.basket_id") == F.col("large"), "left_semi")
    return small.unionByName(basket_days.large_basket_days(reduced._stage("large_returns", lambda: panel.returns_of(closes))))


def member_influence(monitor: Monitor) -> DataFrame:
    """basket_id, ticker, week, index, index_without, influence per priced basket member.

    ``week`` and ``index`` are the basket's latest; ``index_without`` is what the same
    week's index would be had the ticker never been listed, NULL if there would be
    none.  A positive influence means that the ticker raises the index.

    The reduced baskets are scored like any others, all in one pass: a basket's
    calendar, benchmark and windows follow from its entries, and a ticker that alone
    traded on some day changes all three.  Closes are sent once per basket, not once
    per ticker that it may lack.  Closes, macro values and standardized
    filings don't depend on baskets and are taken from the full run.
    """
    members = baskets.available_members(monitor.universe, monitor.listed_closes)
    latest = monitor.index.groupBy("basket_id").agg(F.max("week").alias("week"), F.max_by("index", "week").alias("index"))
    members = members.join(latest, "basket_id").select("basket_id", "ticker", "week", "index")
    entries = without_each_ticker(monitor.inputs.baskets, members)
    reduced = dataclasses.replace(monitor, inputs=monitor.inputs.with_table("baskets", entries), store=None).with_stages_of(monitor, *OF_TICKERS)
    reduced.xs = reduced._stage("cross_section", lambda: _days_without(monitor, reduced))
    lacking = reduced.index.select("basket_id.basket_id", F.col("basket_id.without").alias("ticker"), "week", F.col("index").alias("index_without"))
    joined = members.join(lacking, ["basket_id", "ticker", "week"], "left")
    return joined.select("basket_id", "ticker", "week", "index", "index_without", (F.col("index") - F.col("index_without")).alias("influence"))
