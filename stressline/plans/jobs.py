"""Runnable jobs: each takes a session and the folder holding the raw tables.

Every function reads ``<folder>/<table>.parquet`` through :class:`Inputs`,
runs the operators it needs on Spark and returns a DataFrame with fixed
columns.  Jobs that write outputs put them in a fresh folder below the
session's shared work root (``spark.stressline.workDir``, else the checkpoint
folder).  Nothing here collects data to the driver except configuration
values (a few flags).
"""

from __future__ import annotations

import datetime
import hashlib
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stressline.operators import backtest, baskets, composite, divergence, episodes, market, narrative, outcomes, panel, reaction, report, scoring, text, weekly, weight_fit, wording
from stressline.plans.monitor import Monitor, Params, coverage_check as _coverage
from stressline.plans import comparisons, outputs
from stressline.plans.dated_runs import DatedRuns, PointInTime, month_end_fridays
from stressline.session import new_run_folder, shared_root
from stressline.sources import filings, prices
from stressline.sources.store import TableStore, input_state
from stressline.sources.tables import Inputs
from stressline.streaming import feeds

LATE_CUTOFF = "2026-12-01 00:00:00"
ASOF_DATE = "2024-06-28"
REPORT_DATE = "2026-06-26"


def _monitor(spark: SparkSession, folder: str, **kw) -> Monitor:
    return Monitor(Inputs(spark, folder), **kw)


# ---- ingest -------------------------------------------------------------------

def price_payload_triage(spark: SparkSession, folder: str) -> DataFrame:
    """Status of every CSV price download (usable or why not) and its row count."""
    return prices.price_payload_triage(Inputs(spark, folder).price_payloads)


def price_csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Daily closes parsed from each basket ticker's latest usable CSV download.

    Rejected downloads (ticker, key, status) and the count of lines dropped
    per ticker are written as report tables.
    """
    csv = _monitor(spark, folder).csv
    _reports(spark, "csv-ingest", quarantine=csv.quarantine, dropped_lines=csv.dropped_lines)
    return csv.rows


def price_bars_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One authoritative bar per (ticker, trade_date) from repeated feed deliveries."""
    return prices.price_bars_dedup(Inputs(spark, folder).price_bars)


def daily_close_panel(spark: SparkSession, folder: str) -> DataFrame:
    """The curated close per (ticker, date), written clustered by ticker and read back."""
    store = TableStore(spark, new_run_folder(spark, "curated"))
    return _monitor(spark, folder, store=store, stored=frozenset({"prices"})).close_panel


def macro_json_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """One value per configured macro series and date from the latest download.

    Series that yield nothing are written to a report with the reason.
    """
    ingest = _monitor(spark, folder).macro_ingest
    _reports(spark, "macro-ingest", skipped=ingest.skipped)
    return ingest.rows


def company_directory_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """One company id per upper-cased ticker."""
    return filings.company_directory_ingest(Inputs(spark, folder).directory_payloads)


def filing_index_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """One row per listed filing of each company's latest index download."""
    return filings.filing_index_ingest(Inputs(spark, folder).filing_index_payloads)


def eligible_filings(spark: SparkSession, folder: str) -> DataFrame:
    """Annual and quarterly reports with their effective dates."""
    return _monitor(spark, folder).eligible


def company_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Member tickers mapped to company ids; unknown tickers are written to a report."""
    lookup = _monitor(spark, folder).lookup
    _reports(spark, "company-lookup", unknown=lookup.unknown)
    return lookup.rows


def filing_document_text(spark: SparkSession, folder: str) -> DataFrame:
    """Text of every filing document whose latest fetch succeeded.

    Documents whose latest fetch failed are written to a quarantine table.
    """
    docs = filings.filing_document_text(Inputs(spark, folder).filing_documents)
    _reports(spark, "document-text", quarantine=docs.quarantine)
    return docs.rows


def lexicon_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Word count and lexicon hits per category of every usable document."""
    m = _monitor(spark, folder)
    return text.lexicon_counts(text.usable_counts(m.inputs.filing_documents, m.lexicon))


def text_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The four language metrics of every usable document."""
    m = _monitor(spark, folder)
    return text.text_metrics(text.usable_counts(m.inputs.filing_documents, m.lexicon))


def first_n_filings(spark: SparkSession, folder: str) -> DataFrame:
    """Each member ticker's first four eligible reports with usable text."""
    return _monitor(spark, folder).selected_filings


def filing_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Language metrics of every selected filing of every basket member.

    Writes the curated filing-signal table, the unknown tickers and the
    quarantine of failed documents.
    """
    store = TableStore(spark, new_run_folder(spark, "filing-signals"))
    m = _monitor(spark, folder, store=store, stored=frozenset({"filing_signals"}))
    signals = m.filing_signals
    store.write("unknown_tickers", m.lookup.unknown)
    store.write("document_quarantine", m.document_text.quarantine)
    return signals


def filing_zscore(spark: SparkSession, folder: str) -> DataFrame:
    """Filing metrics standardized within each ticker."""
    return _monitor(spark, folder).filing_zscores


def filing_date_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Per basket and filing date, the mean standardized metrics of its members."""
    return _monitor(spark, folder).filing_means


def weekly_asof_filings(spark: SparkSession, folder: str) -> DataFrame:
    """Filing means carried onto Fridays, at most 91 days old."""
    return _monitor(spark, folder).weekly_filings


def smoothed_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Thirteen-week change of the four-week mean efficiency-to-transform ratio."""
    return narrative.smoothed_trend(_monitor(spark, folder).weekly_filings)


def narrative_features(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly narrative features per basket, gaps set to zero."""
    return _monitor(spark, folder).narrative


def filing_language_change(spark: SparkSession, folder: str) -> DataFrame:
    """How much each report's wording changed from the company's previous one of its form."""
    m = _monitor(spark, folder)
    return wording.filing_language_change(m.eligible, m.inputs.filing_documents)


def spreading_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases that most companies have newly taken up in their latest reports."""
    m = _monitor(spark, folder)
    return wording.spreading_phrases(m.eligible, m.inputs.filing_documents, m.inputs.lexicon_terms)


# ---- baskets and prices -----------------------------------------------------------

def ticker_universe(spark: SparkSession, folder: str) -> DataFrame:
    """Each basket's distinct tickers with role and first-seen order."""
    return baskets.ticker_universe(Inputs(spark, folder).baskets)


def available_members(spark: SparkSession, folder: str) -> DataFrame:
    """Basket members with any curated price row."""
    m = _monitor(spark, folder)
    return baskets.available_members(m.universe, m.close_panel)


def basket_config_check(spark: SparkSession, folder: str) -> DataFrame:
    """Every problem of every basket definition."""
    m = _monitor(spark, folder)
    return baskets.basket_config_check(m.inputs.baskets, m.close_panel)


def basket_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """The tickers outside each basket whose returns move most like the basket's."""
    m = _monitor(spark, folder)
    return panel.basket_candidates(m.universe, m.close_panel, m.xs)


def price_feed_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Validation counts of the bar feed per ticker."""
    return prices.price_feed_quality(Inputs(spark, folder).price_bars)


def basket_price_panel(spark: SparkSession, folder: str) -> DataFrame:
    """All loaded tickers of a basket on the basket's own calendar."""
    return _monitor(spark, folder).returns.select("basket_id", "date", "ticker", "role", "close")


def simple_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Daily simple returns per basket ticker, without filling gaps."""
    return panel.simple_returns(_monitor(spark, folder).returns)


def basket_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Mean member return and mean member price per basket and date."""
    return panel.basket_mean(_monitor(spark, folder).xs)


def benchmark_return(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark's return per basket return date, or the all-ticker fallback."""
    return panel.benchmark_return(_monitor(spark, folder).xs)


def momentum(spark: SparkSession, folder: str) -> DataFrame:
    """21-row change of the mean member price, and its acceleration."""
    return market.momentum(_monitor(spark, folder).xs)


def realized_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Annualized 21-row volatility of the basket return and its volatility."""
    return market.realized_volatility(_monitor(spark, folder).xs)


def relative_strength(spark: SparkSession, folder: str) -> DataFrame:
    """21-row sum of basket minus benchmark return."""
    return market.relative_strength(_monitor(spark, folder).xs)


def market_features(spark: SparkSession, folder: str) -> DataFrame:
    """All daily market features per basket calendar date.

    Baskets without priced members get a status row in a report table
    instead of stopping the run.
    """
    m = _monitor(spark, folder)
    _reports(spark, "market-features", basket_status=baskets.pricing_status(m.inputs.baskets, m.universe, m.close_panel))
    return m.market


def last_trading_date(spark: SparkSession, folder: str) -> DataFrame:
    """Latest priced date per ticker and per basket."""
    m = _monitor(spark, folder)
    return panel.last_trading_date(m.close_panel, m.returns)


def dispersion(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-sectional deviation of member returns per basket and member date."""
    return divergence.dispersion(_monitor(spark, folder).xs)


def crowding(spark: SparkSession, folder: str) -> DataFrame:
    """Mean 63-row pairwise correlation of basket members, self-pairs included."""
    return _monitor(spark, folder).divergence.select("basket_id", "date", "ai_crowding_corr")


def divergence_features(spark: SparkSession, folder: str) -> DataFrame:
    """Dispersion and crowding per basket member date."""
    return _monitor(spark, folder).divergence


def benchmark_drawdown(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark close against its 63-row high."""
    return _monitor(spark, folder).drawdown


def macro_features(spark: SparkSession, folder: str) -> DataFrame:
    """Credit spread and volatility index on every basket calendar date."""
    return _monitor(spark, folder).macro


def weekly_last(spark: SparkSession, folder: str) -> DataFrame:
    """Market, divergence and macro features resampled to Friday weeks (long)."""
    m = _monitor(spark, folder)
    parts = [
        weekly.to_long(m.market_weekly, "market", weekly.MARKET_COLUMNS),
        weekly.to_long(m.divergence_weekly, "divergence", weekly.DIVERGENCE_COLUMNS),
        weekly.to_long(m.macro_weekly, "macro", weekly.MACRO_COLUMNS),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def weekly_feature_panel(spark: SparkSession, folder: str) -> DataFrame:
    """The ten weekly component inputs per basket on market weeks (long)."""
    return _monitor(spark, folder).feature_panel.select("basket_id", "week", "component", "value")


def finite_or_default(spark: SparkSession, folder: str, default_zero: bool = False) -> DataFrame:
    """Weekly inputs with NaN and infinities made missing, or zero as missing ones are with ``default_zero``."""
    return scoring.finite_or_default(_monitor(spark, folder).feature_panel, default_zero=default_zero)


# ---- scoring and index ----------------------------------------------------------------

def series_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact whole-history 5% and 95% quantiles of every component input."""
    return scoring.series_quantiles(_monitor(spark, folder).feature_panel)


def approx_series_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based 5% and 95% quantiles of every component input."""
    return scoring.approx_series_quantiles(_monitor(spark, folder).feature_panel)


def winsorize(spark: SparkSession, folder: str) -> DataFrame:
    """Every component input clipped to its whole-history quantiles."""
    return _monitor(spark, folder).scored.select("basket_id", "week", "component", "clipped")


def rolling_robust_z(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing 104-row robust z-score of each clipped series."""
    return _monitor(spark, folder).scored.select("basket_id", "week", "component", "z")


def logistic_score(spark: SparkSession, folder: str) -> DataFrame:
    """Robust z-scores mapped onto 0-100."""
    return _monitor(spark, folder).scored.select("basket_id", "week", "component", "score")


def component_scores(spark: SparkSession, folder: str, params: Params = Params()) -> DataFrame:
    """The ten weekly component scores per basket, written as a component table."""
    store = TableStore(spark, new_run_folder(spark, "components"))
    return _monitor(spark, folder, params=params, store=store, stored=frozenset({"components"})).scores


def weighted_composite(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly weighted mean of the weighted components present."""
    return composite.weighted_composite(_monitor(spark, folder).composite)


def composite_band(spark: SparkSession, folder: str) -> DataFrame:
    """Index with a band of one deviation of the weighted components."""
    return composite.composite_band(_monitor(spark, folder).composite)


def regime_label(spark: SparkSession, folder: str) -> DataFrame:
    """Regime and interpretation of every weekly index value."""
    return composite.regime_label(_monitor(spark, folder).composite)


def stress_index(spark: SparkSession, folder: str, params: Params = Params()) -> DataFrame:
    """Flagship weekly run: curated inputs to index, band and regime per basket.

    The run writes its curated tables, component scores, index, coverage
    status and backtest metrics to a fresh run folder.
    """
    store = TableStore(spark, new_run_folder(spark, "weekly"))
    run = outputs.WeeklyRun(_monitor(spark, folder, params=params, store=store))
    run.score()
    return run.monitor.index.select("basket_id", "week", "index", "band_lower", "band_upper", "regime")


def coverage_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per basket: could it be scored, and if not, why."""
    return _coverage(_monitor(spark, folder))


def component_contribution(spark: SparkSession, folder: str) -> DataFrame:
    """Share and contribution of each weighted component to each week's index."""
    m = _monitor(spark, folder)
    return composite.component_contribution(m.index, m.scores, m.inputs.component_weights)


def regime_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Weeks in which a basket's regime changes."""
    return composite.regime_transitions(_monitor(spark, folder).index)


def regime_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Baskets per regime and week, with the mean index."""
    return composite.regime_counts(_monitor(spark, folder).index)


# ---- backtest ----------------------------------------------------------------------

def cumulative_return(spark: SparkSession, folder: str) -> DataFrame:
    """Running growth of one unit in the basket's mean member return."""
    return _monitor(spark, folder).growth


def stress_events(spark: SparkSession, folder: str) -> DataFrame:
    """Days whose 63-row drawdown is in the basket's deepest tenth."""
    return _monitor(spark, folder).events


def event_signal_match(spark: SparkSession, folder: str) -> DataFrame:
    """Latest index signal within 30 index rows before each stress day."""
    m = _monitor(spark, folder)
    return backtest.event_signal_match(m.index, m.events)


def signal_metrics(spark: SparkSession, folder: str, params: Params = Params()) -> DataFrame:
    """Hits, precision, recall and lead of the index signal per basket."""
    return _monitor(spark, folder, params=params).signal_metrics()


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest metrics per basket at thresholds 50, 55, ..., 90."""
    m = _monitor(spark, folder)
    return backtest.threshold_sweep(m.index, m.events)


def stress_propagation(spark: SparkSession, folder: str) -> DataFrame:
    """How often and how soon stress in one component is followed by stress in another."""
    return outcomes.stress_propagation(_monitor(spark, folder).scores)


def regime_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Returns and deepest losses of each basket in the 13 weeks after weeks of each regime."""
    m = _monitor(spark, folder)
    return outcomes.regime_outcomes(m.index, m.growth)


def signal_significance(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each basket's index caught stress better than the same index shifted in time."""
    m = _monitor(spark, folder)
    return backtest.signal_significance(m.index, m.events)


def fitted_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Component weights learned from past stress, tested on later weeks against the hand-set ones."""
    m = _monitor(spark, folder)
    return weight_fit.fitted_weights(m.scores, m.events, m.inputs.component_weights)


def similar_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """The past weeks, of any basket, most like each basket's latest, and the index after them."""
    m = _monitor(spark, folder)
    return episodes.similar_episodes(m.index, m.scores)


def report_reaction(spark: SparkSession, folder: str) -> DataFrame:
    """How share prices moved after reports became public, by strength of each language metric."""
    return reaction.reaction_levels(_monitor(spark, folder).report_cases)


# ---- report ----------------------------------------------------------------------

def latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Latest index row and latest component scores per basket."""
    return _monitor(spark, folder).snapshot.drop("ordinal")


def summary(spark: SparkSession, folder: str, params: Params = Params()) -> DataFrame:
    """Per basket: as-of week, index, regime, interpretation, labelled scores."""
    return _monitor(spark, folder, params=params).summary


def asof_summary(spark: SparkSession, folder: str, asof_date: str = ASOF_DATE) -> DataFrame:
    """The summary restated as of a date, after scoring all history."""
    m = _monitor(spark, folder)
    return report.asof_summary(m.index, m.scores, asof_date)


def since_or_all(spark: SparkSession, folder: str) -> DataFrame:
    """Chart range of each basket's index history."""
    return report.since_or_all(_monitor(spark, folder).index)


def timeseries_table(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly index, band and the ten scores side by side."""
    m = _monitor(spark, folder)
    return report.timeseries_table(m.index, m.scores)


def labelled_components(spark: SparkSession, folder: str) -> DataFrame:
    """Display label of every component key."""
    return report.labelled_components(Inputs(spark, folder).component_weights)


def delta_sigma(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly score changes in units of their recent deviation."""
    return _monitor(spark, folder).delta_sigma.drop("ordinal")


def top_movers(spark: SparkSession, folder: str) -> DataFrame:
    """The five biggest component moves of each basket's latest week."""
    return _monitor(spark, folder).movers


def containment(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly containment rule and the calm channels."""
    m = _monitor(spark, folder)
    return report.containment(m.index, m.scores)


def sector_callout(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly sector-specific stress rule."""
    m = _monitor(spark, folder)
    return report.sector_callout(m.index, m.scores)


def stress_triggers(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly codes of the stress conditions not yet met."""
    m = _monitor(spark, folder)
    return report.stress_triggers(m.index, m.scores)


def explanation(spark: SparkSession, folder: str, params: Params = Params()) -> DataFrame:
    """One explanation record per basket for its latest week."""
    return _monitor(spark, folder, params=params).explanation


def trend_profile(spark: SparkSession, folder: str) -> DataFrame:
    """0-9 level profile of the recent index and component history."""
    m = _monitor(spark, folder)
    return report.trend_profile(m.index, m.scores)


# ---- outputs and runs ----------------------------------------------------------------

def timeseries_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the wide weekly history as CSV with a header; returns the written rows."""
    m = _monitor(spark, folder)
    out = new_run_folder(spark, "csv")
    return outputs.write_timeseries_csv(report.timeseries_table(m.index, m.scores), out)


def json_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write summaries and index history as JSON records; returns the history."""
    m = _monitor(spark, folder)
    out = new_run_folder(spark, "json")
    outputs.write_summary_json(m.summary, f"{out}/summary")
    return outputs.write_history_json(m.index, f"{out}/history")


def curated_refresh(spark: SparkSession, folder: str, refresh: bool = False, root: str | None = None) -> DataFrame:
    """Build or reuse the stored curated prices, macro and filing-signal tables."""
    store = TableStore(spark, root or f"{shared_root(spark)}/stressline-curated-{_fingerprint(folder)}")
    return outputs.curated_refresh(_monitor(spark, folder), store, refresh)


def weekly_report_run(spark: SparkSession, folder: str, params: Params = Params(), asof: str | None = None) -> DataFrame:
    """Whole weekly run with every report output; one status row per basket.

    With ``asof`` the report covers the weeks up to that date only.
    """
    store = TableStore(spark, new_run_folder(spark, "report"))
    return outputs.WeeklyRun(_monitor(spark, folder, params=params, store=store)).report(asof)


def resumable_weekly_run(spark: SparkSession, folder: str, root: str | None = None, params: Params = Params()) -> DataFrame:
    """The weekly scoring run, resuming a stopped run over the same inputs.

    Below ``root`` the run folder is named by the parameters and the state of
    the input files, so a restart reuses the stages its predecessor committed,
    while new or replaced files start a run of their own.
    """
    run_name = f"stressline-run-{_fingerprint(input_state(spark, folder), repr(params))}"
    store = TableStore(spark, f"{root or shared_root(spark)}/{run_name}")
    run = outputs.WeeklyRun(_monitor(spark, folder, params=params, store=store))
    run.score()
    return run.monitor.index.select("basket_id", "week", "index", "band_lower", "band_upper", "regime")


def late_data_restatement(spark: SparkSession, folder: str, cutoff: str = LATE_CUTOFF) -> DataFrame:
    """Weekly index values that change once bars loaded after ``cutoff`` count."""
    full = _monitor(spark, folder)
    early = comparisons.without_late_bars(full, F.lit(cutoff).cast("timestamp"))
    return outputs.restatement(early.index, full.index)


def asof_report_run(spark: SparkSession, folder: str, asof: str = REPORT_DATE) -> DataFrame:
    """Whole report as of a past date, with every output file; one row per basket with weeks by then."""
    store = TableStore(spark, new_run_folder(spark, "report"))
    return outputs.WeeklyRun(_monitor(spark, folder, store=store)).report_until(asof)


def settings_comparison(spark: SparkSession, folder: str, settings: Mapping[str, comparisons.Setting] = comparisons.SETTINGS) -> DataFrame:
    """Every basket's weekly index under several user settings, and how far each shifts it."""
    return comparisons.settings_comparison(_monitor(spark, folder), settings)


def member_influence(spark: SparkSession, folder: str) -> DataFrame:
    """Each basket's latest index against that of the basket without one of its members."""
    return comparisons.member_influence(_monitor(spark, folder))


def index_revision_history(spark: SparkSession, folder: str, run_dates: Sequence[datetime.date] = month_end_fridays(2026)) -> DataFrame:
    """Every week's index as each past run published it, and its change since the run before.

    A run sees only what was known by the end of its date.
    """
    return DatedRuns(Inputs(spark, folder), run_dates=run_dates).revisions


def point_in_time_index(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly index per basket from what was known at each week's end (Friday, 24:00 UTC).

    Late bars, corrections and CSV downloads count from the week in which they
    arrived and never revise an earlier one.  Scores winsorize with quantiles of
    the past only.  A company's filings are the newest that were public by each
    week, and are standardized among themselves.  Macro values count from the day
    of their release, and revisions from theirs.
    """
    m = PointInTime(Inputs(spark, folder), params=Params(point_in_time=True))
    return m.index.select("basket_id", "week", "index", "band_lower", "band_upper", "regime")


def _reports(spark: SparkSession, kind: str, **tables: DataFrame) -> TableStore:
    """Write side reports of a job to a fresh run folder."""
    store = TableStore(spark, new_run_folder(spark, kind))
    for name, df in tables.items():
        store.write(name, df)
    return store


def _fingerprint(*parts: str) -> str:
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]



# ---- streams ---------------------------------------------------------------------

def price_bars_stream_upsert(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Consume the bar feed as a stream into the curated latest-bar table.

    Table and checkpoint lie in a folder named by the input's, so the next call
    takes only the files added since.
    """
    root = root or f"{shared_root(spark)}/stressline-bars-stream-{_fingerprint(folder)}"
    return feeds.price_bars_stream_upsert(spark, f"{folder}/price_bars.parquet", root)


def filing_documents_stream_metrics(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Consume fetched filing documents as a stream into per-document metrics.

    Resumes like the bar stream; failed documents go to a quarantine table.
    """
    lexicon = text.read_lexicon(Inputs(spark, folder).lexicon_terms)
    root = root or f"{shared_root(spark)}/stressline-documents-stream-{_fingerprint(folder)}"
    return feeds.filing_documents_stream_metrics(spark, f"{folder}/filing_documents.parquet", lexicon, root)
