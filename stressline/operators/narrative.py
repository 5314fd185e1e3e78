"""From filing indexes and documents to weekly narrative features.

eligible filings -> first N per member ticker with usable text -> four
language metrics -> per-ticker z-scores -> per-basket means by filing
date -> as-of carry onto Fridays (91-day staleness) -> smoothed ratio
trend -> weekly narrative features with gaps set to zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stressline import config
from stressline.functions.columns import ffill, finite_or_null, friday_of, iso_date, past_rows
from stressline.operators.baskets import listed_members
from stressline.operators.text import METRICS
from stressline.operators.weekly import week_spine

Z_METRICS = ("ai_density", "pricing_pressure", "risk_language")


def eligible_filings(index_rows: DataFrame, public_date: bool = False) -> DataFrame:
    """cik, pos, form, date, doc_url of annual and quarterly reports.

    Forms must equal '10-K' or '10-Q' exactly.  The date is the report date
    if given, else the filing date; rows with neither (or an unparseable
    one) are dropped.  With ``public_date`` only the filing date counts,
    dating each report when it became public.
    """
    raw = F.nullif(F.col("filing_date"), F.lit(""))
    if not public_date:
        raw = F.coalesce(F.nullif(F.col("report_date"), F.lit("")), raw)
    out = index_rows.filter(F.col("form").isin(*config.PERIODIC_FORMS)).select(
        "cik", "pos", "form", iso_date(raw).alias("date"), "doc_url"
    )
    return out.filter(F.col("date").isNotNull())


def first_n_filings(known: DataFrame, eligible: DataFrame, usable_docs: DataFrame, n: int | None = config.FILINGS_PER_TICKER) -> DataFrame:
    """ticker, pos, slot, date, doc_url: each ticker's first ``n`` usable reports, or all with None.

    ``known`` holds (ticker, cik) of tickers the directory knows.  Filings
    are taken in index order (newest listed first), not date order; a
    filing whose document is not usable does not use a slot.  The
    row_number filter becomes a per-group limit in the plan.
    """
    cand = known.select("ticker", "cik").join(eligible, "cik")
    cand = cand.join(usable_docs.select("doc_url"), "doc_url", "left_semi")
    w = Window.partitionBy("ticker").orderBy("pos")
    ranked = cand.withColumn("slot", F.row_number().over(w).cast("bigint"))
    if n is not None:
        ranked = ranked.filter(F.col("slot") <= n)
    return ranked.select("ticker", "pos", "slot", "date", "doc_url")


def filing_signals(selected: DataFrame, metrics: DataFrame) -> DataFrame:
    """ticker, pos, date and the four metrics of every selected filing."""
    return selected.join(metrics.select("doc_url", *METRICS), "doc_url").select("ticker", "pos", "date", *METRICS)


def _standardized(c: str, mean: Column, sd: Column) -> Column:
    return ((F.col(c) - mean) / F.when(sd == 0, F.lit(1.0)).otherwise(sd)).alias(c)


def filing_zscore(signals: DataFrame) -> DataFrame:
    """Standardize three metrics within each ticker's filings (population sd; 0 -> 1)."""
    w = Window.partitionBy("ticker")
    z = {c: _standardized(c, F.avg(c).over(w), F.stddev_pop(c).over(w)) for c in Z_METRICS}
    return signals.select("ticker", "pos", "date", *(z.get(c, F.col(c)) for c in METRICS))


def filing_zscore_when_public(signals: DataFrame, n: int = config.FILINGS_PER_TICKER) -> DataFrame:
    """Standardize each filing among the ``n`` newest that were public on its date.

    ``signals`` holds every filing by the date it became public.  Filings of
    one day see each other, and only the ``n`` newest of them stay, so later
    filings never change a row.
    """
    newest = Window.partitionBy("ticker").orderBy("date", F.desc("pos")).rowsBetween(1 - n, Window.currentRow)
    day = Window.partitionBy("ticker", "date")
    stats = F.struct(*(f(c).over(newest).alias(f"{c}_{name}") for c in Z_METRICS for name, f in (("mean", F.avg), ("sd", F.stddev_pop))))
    known = (
        signals.withColumn("_stats", stats)
        .withColumn("_place", F.row_number().over(day.orderBy("pos")))
        .withColumn("_known", F.min_by("_stats", "pos").over(day))
        .filter(F.col("_place") <= n)
    )
    z = {c: _standardized(c, F.col(f"_known.{c}_mean"), F.col(f"_known.{c}_sd")) for c in Z_METRICS}
    return known.select("ticker", "pos", "date", *(z.get(c, F.col(c)) for c in METRICS))


def filing_date_mean(baskets: DataFrame, zscores: DataFrame) -> DataFrame:
    """basket_id, date, the four metric means and n_filings per filing date."""
    return member_date_mean(listed_members(baskets), zscores)


def member_date_mean(members: DataFrame, zscores: DataFrame) -> DataFrame:
    """Like :func:`filing_date_mean`, for members given as (basket_id, ticker)."""
    j = members.join(zscores, "ticker")
    return j.groupBy("basket_id", "date").agg(
        *[F.avg(c).alias(c) for c in METRICS], F.count(F.lit(1)).cast("bigint").alias("n_filings")
    )


def weekly_asof_filings(means: DataFrame, stale_days: int = config.FILING_STALE_DAYS, through: Column | None = None) -> DataFrame:
    """basket_id, week, src_date and the four metrics on every Friday.

    Fridays run from the week of a basket's first filing date to that of
    its last.  Each takes the latest filing-date row on or before it if at
    most ``stale_days`` old, else NULLs.  Written as a union of spine and
    observations ordered by date (observations first on ties) with the
    latest observation carried inside a struct.  ``through`` is a Friday
    up to which every basket's weeks run at least.
    """
    bounds = means.groupBy("basket_id").agg(
        friday_of(F.min("date")).alias("first_week"), friday_of(F.max("date")).alias("last_week")
    )
    if through is not None:
        bounds = bounds.withColumn("last_week", F.greatest("last_week", through))
    spine = week_spine(bounds).select(
        "basket_id", F.col("week").alias("t"), F.lit(1).alias("kind"), F.lit(None).cast(
            "struct<d:date,ai_density:double,efficiency_transform_ratio:double,pricing_pressure:double,risk_language:double>"
        ).alias("obs")
    )
    obs = means.select(
        "basket_id",
        F.col("date").alias("t"),
        F.lit(0).alias("kind"),
        F.struct(F.col("date").alias("d"), *[F.col(c) for c in METRICS]).alias("obs"),
    )
    w = Window.partitionBy("basket_id").orderBy("t", "kind")
    u = spine.unionByName(obs).withColumn("_last", ffill(F.col("obs"), w))
    fresh = F.datediff(F.col("t"), F.col("_last.d")) <= stale_days
    return u.filter(F.col("kind") == 1).select(
        "basket_id",
        F.col("t").alias("week"),
        F.when(fresh, F.col("_last.d")).alias("src_date"),
        *[F.when(fresh, F.col(f"_last.{c}")).alias(c) for c in METRICS],
    )


def smoothed_trend(weekly: DataFrame, smooth: int = config.RATIO_SMOOTH_ROWS, lag: int = config.RATIO_TREND_ROWS) -> DataFrame:
    """basket_id, week, efficiency_transform_trend.

    Four-row mean of the ratio (one value is enough), carried forward, then
    its 13-row percent change; NULL or infinite changes become 0.
    """
    w = Window.partitionBy("basket_id").orderBy("week")
    s = F.avg("efficiency_transform_ratio").over(past_rows(w, smooth))
    d = weekly.withColumn("_s", s).withColumn("_p", ffill(F.col("_s"), w))
    trend = F.try_divide(F.col("_p"), F.lag("_p", lag).over(w)) - 1
    return d.select("basket_id", "week", F.coalesce(finite_or_null(trend), F.lit(0.0)).alias("efficiency_transform_trend"))


def _zero(c):
    """NULL, NaN and infinities become 0."""
    return F.coalesce(finite_or_null(c), F.lit(0.0))


def narrative_features(weekly: DataFrame, smooth: int = config.RATIO_SMOOTH_ROWS, lag: int = config.RATIO_TREND_ROWS) -> DataFrame:
    """basket_id, week, ai_density, efficiency_transform_trend, pricing_pressure, risk_language.

    One row per as-of week; gaps (stale weeks) become 0.
    """
    w = Window.partitionBy("basket_id").orderBy("week")
    s = F.avg("efficiency_transform_ratio").over(past_rows(w, smooth))
    d = weekly.withColumn("_s", s).withColumn("_p", ffill(F.col("_s"), w))
    trend = F.try_divide(F.col("_p"), F.lag("_p", lag).over(w)) - 1
    return d.select(
        "basket_id",
        "week",
        _zero(F.col("ai_density")).alias("ai_density"),
        _zero(trend).alias("efficiency_transform_trend"),
        _zero(F.col("pricing_pressure")).alias("pricing_pressure"),
        _zero(F.col("risk_language")).alias("risk_language"),
    )
