"""The monitor run: every stage from raw inputs to index, lazily and once.

``Monitor`` wires the operators together.  Each stage is built on first
use; stages that several later stages read (the curated close panel, the
returns panel, the per-date cross-section, the weekly market features, the
document metrics, the component scores and the index) are committed as Parquet
tables in the shared work folder and read back, so forks of the plan do
not recompute them and an executor loss replays from the stored table
rather than from the raw inputs.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stressline import config
from stressline.functions.columns import friday_of
from stressline.operators import backtest, basket_days, baskets, composite, divergence, macro, market, narrative, panel, reaction, report, scoring, text, weekly
from stressline.session import new_run_folder
from stressline.sources import filings, prices
from stressline.sources.macro import macro_json_ingest, macro_values_when_public
from stressline.sources.store import TableStore
from stressline.sources.tables import Inputs


@dataclass(frozen=True)
class Params:
    """Model parameters; the defaults are the published model's."""

    score_window: int = config.SCORE_WINDOW
    q_low: float = config.WINSOR_QUANTILES[0]
    q_high: float = config.WINSOR_QUANTILES[1]
    filings_per_ticker: int = config.FILINGS_PER_TICKER
    signal_threshold: float = config.SIGNAL_THRESHOLD
    signal_lookback: int = config.SIGNAL_LOOKBACK_ROWS
    point_in_time: bool = False
    """Score each week only from what was known then: expanding quantiles, and
    the newest filings and macro values that were public by then."""


@dataclass
class Monitor:
    """Every stage of one run over one set of inputs.

    With a ``store`` each named stage is written there as a committed table
    and reused when it is already present, so a stopped run resumes from
    its first unfinished stage.  Without one, stages are committed to a
    fresh run folder.
    ``refresh`` names curated tables to rebuild even when stored.
    """

    inputs: Inputs
    params: Params = field(default_factory=Params)
    checkpoint_stages: bool = True
    store: TableStore | None = None
    refresh: frozenset[str] = frozenset()
    stored: frozenset[str] | None = None

    def __post_init__(self) -> None:
        self.actions: dict[str, str] = {}
        self._scratch: TableStore | None = None

    def with_stages_of(self, other: Monitor, *names: str) -> Monitor:
        """This run with the named stages of another in place of its own."""
        for name in names:
            setattr(self, name, getattr(other, name))
        return self

    def _stage(self, name: str, make: Callable[[], DataFrame], cluster_by: list[str] | None = None) -> DataFrame:
        """Commit a stage that later stages fork from, and read it back.

        Written once as Parquet in the shared work folder, a stage is neither
        recomputed by each branch that reads it nor replayed from the raw
        inputs after an executor loss.  ``make`` is not called for a stage that
        is already stored, so nothing upstream of it runs.
        """
        if self.store is not None and (self.stored is None or name in self.stored):
            table, action = self.store.build(name, make, refresh=name in self.refresh, cluster_by=cluster_by)
            self.actions[name] = action
            return table
        if not self.checkpoint_stages:
            return make()
        if self._scratch is None:
            self._scratch = TableStore(self.inputs.spark, new_run_folder(self.inputs.spark, "stages"))
        return self._scratch.write(name, make(), cluster_by=cluster_by)

    # ---- prices -----------------------------------------------------------
    @cached_property
    def csv(self) -> prices.CsvIngest:
        return prices.price_csv_ingest(self.inputs.price_payloads, self.inputs.baskets)

    @cached_property
    def close_panel(self) -> DataFrame:
        """ticker, date, close, source: the curated daily close panel."""
        return self._stage("prices", lambda: prices.daily_close_panel(self.inputs.price_bars, self.csv.rows), cluster_by=["ticker", "date"])

    @cached_property
    def universe(self) -> DataFrame:
        return baskets.ticker_universe(self.inputs.baskets)

    @property
    def listed_bars(self) -> DataFrame:
        """The feed's bars of tickers that some basket lists."""
        listed = self.universe.select(F.col("ticker").alias("_listed"))
        return self.inputs.price_bars.join(listed, prices.clean_ticker(F.col("ticker")) == F.col("_listed"), "left_semi")

    @cached_property
    def listed_closes(self) -> DataFrame:
        """The rows of ``close_panel`` that baskets need: other tickers' bars are not settled for them.

        Where the whole panel is stored or at hand, it serves.
        """
        if self.store is not None or "close_panel" in vars(self):
            return self.close_panel
        return self._stage("listed_prices", lambda: prices.daily_close_panel(self.listed_bars, self.csv.rows).drop("source").sortWithinPartitions("ticker", "date"))

    @property
    def basket_closes(self) -> DataFrame:
        return panel.basket_closes(self.universe, self.listed_closes)

    @cached_property
    def returns(self) -> DataFrame:
        """The dense basket price panel with simple returns and role flags."""
        return self._stage("returns", lambda: panel.returns_of(self.basket_closes))

    @cached_property
    def xs(self) -> DataFrame:
        """The per-(basket, date) cross-section, crowding included."""
        return self._stage("cross_section", self._basket_days)

    @cached_property
    def large_baskets(self) -> DataFrame | None:
        """basket_id of baskets too large for one task; None if there are none."""
        found = basket_days.large_baskets(self.universe)
        return None if found.isEmpty() else found

    def _basket_days(self) -> DataFrame:
        if self.large_baskets is None:
            return basket_days.basket_days(self.basket_closes)
        small = basket_days.basket_days(self.basket_closes.join(self.large_baskets, "basket_id", "left_anti"))
        large = self._stage("large_returns", lambda: panel.returns_of(self.basket_closes.join(self.large_baskets, "basket_id", "left_semi")))
        return small.unionByName(basket_days.large_basket_days(large))

    @cached_property
    def calendar(self) -> DataFrame:
        return self.xs.select("basket_id", "date")

    # ---- daily features ---------------------------------------------------
    @cached_property
    def market(self) -> DataFrame:
        return market.market_features(self.xs)

    @cached_property
    def divergence(self) -> DataFrame:
        return divergence.member_dates(self.xs, "ai_crowding_corr")

    @cached_property
    def macro_ingest(self):
        return macro_json_ingest(self.inputs.macro_payloads)

    @cached_property
    def macro_rows(self) -> DataFrame:
        """series, date, value: the curated macro table."""
        if self.params.point_in_time:
            return self._stage("macro", lambda: macro_values_when_public(self.inputs.macro_releases))
        return self._stage("macro", lambda: self.macro_ingest.rows)

    @cached_property
    def drawdown(self) -> DataFrame:
        return macro.benchmark_drawdown(self.basket_closes)

    @cached_property
    def macro(self) -> DataFrame:
        return macro.macro_features(self.calendar, self.macro_rows, self.drawdown)

    # ---- filings ----------------------------------------------------------
    @cached_property
    def lexicon(self) -> text.Lexicon:
        return text.read_lexicon(self.inputs.lexicon_terms)

    @cached_property
    def directory(self) -> DataFrame:
        return filings.company_directory_ingest(self.inputs.directory_payloads)

    @cached_property
    def lookup(self) -> baskets.CompanyLookup:
        return baskets.company_lookup(self.inputs.baskets, self.directory)

    @cached_property
    def index_rows(self) -> DataFrame:
        return filings.filing_index_ingest(self.inputs.filing_index_payloads)

    @cached_property
    def eligible(self) -> DataFrame:
        return narrative.eligible_filings(self.index_rows, public_date=self.params.point_in_time)

    @cached_property
    def document_text(self) -> filings.DocumentText:
        return filings.filing_document_text(self.inputs.filing_documents)

    @cached_property
    def selected_filings(self) -> DataFrame:
        """The filings to score, chosen from short columns alone.

        Stored, so that Spark knows how small the table is when it meets the documents.
        """
        known = self.lookup.rows.filter("known").select("ticker", "cik")
        n = None if self.params.point_in_time else self.params.filings_per_ticker
        usable = text.usable_fetches(self.inputs.filing_documents)
        return self._stage("selected_filings", lambda: narrative.first_n_filings(known, self.eligible, usable, n))

    @cached_property
    def document_metrics(self) -> DataFrame:
        """Metrics of the selected filings' documents, computed where the text is read."""
        chosen = self.selected_filings.select("doc_url").distinct()
        return text.document_metrics(self.inputs.filing_documents.join(chosen, "doc_url", "left_semi"), self.lexicon)

    @cached_property
    def filing_signals(self) -> DataFrame:
        """ticker, pos, date and four metrics: the curated filing-signal table."""
        signals = lambda: narrative.filing_signals(self.selected_filings, self.document_metrics)
        return self._stage("filing_signals", signals, cluster_by=["ticker", "pos"])

    @cached_property
    def filing_zscores(self) -> DataFrame:
        if self.params.point_in_time:
            return narrative.filing_zscore_when_public(self.filing_signals, self.params.filings_per_ticker)
        return narrative.filing_zscore(self.filing_signals)

    @cached_property
    def filing_means(self) -> DataFrame:
        return narrative.filing_date_mean(self.inputs.baskets, self.filing_zscores)

    @cached_property
    def weekly_filings(self) -> DataFrame:
        # Weeks up to the last priced one, so that a later filing adds no week before it.
        through = self.xs.select(friday_of(F.max("date"))).scalar() if self.params.point_in_time else None
        return narrative.weekly_asof_filings(self.filing_means, through=through)

    @cached_property
    def narrative(self) -> DataFrame:
        return narrative.narrative_features(self.weekly_filings)

    @cached_property
    def report_cases(self) -> DataFrame:
        """Every public report with its language metrics and the share's return after it."""
        metrics = text.document_metrics(self.inputs.filing_documents, self.lexicon)
        reports = reaction.public_reports(self.index_rows, self.eligible, metrics, self.directory)
        return self._stage("report_cases", lambda: reaction.report_cases(reports, self.close_panel, self.universe))

    # ---- weekly panel and scores -------------------------------------------
    @cached_property
    def market_weekly(self) -> DataFrame:
        return self._stage("market_weekly", lambda: weekly.weekly_last_wide(self.market, weekly.MARKET_COLUMNS))

    @cached_property
    def divergence_weekly(self) -> DataFrame:
        return weekly.weekly_last_wide(self.divergence, weekly.DIVERGENCE_COLUMNS)

    @cached_property
    def macro_weekly(self) -> DataFrame:
        return weekly.weekly_last_wide(self.macro, weekly.MACRO_COLUMNS)

    @cached_property
    def feature_panel(self) -> DataFrame:
        """basket_id, week, component, ordinal, value."""
        wide = weekly.feature_panel_wide(self.market_weekly, self.divergence_weekly, self.macro_weekly, self.narrative)
        return weekly.feature_panel_long(wide)

    @cached_property
    def scored(self) -> DataFrame:
        """The feature panel with clipped, z and score."""
        p = self.params
        return scoring.score_panel(self.feature_panel, p.score_window, p.q_low, p.q_high, p.point_in_time)

    @cached_property
    def scores(self) -> DataFrame:
        """basket_id, week, component, ordinal, score."""
        return self._stage("components", lambda: scoring.component_scores(self.scored))

    @cached_property
    def composite(self) -> DataFrame:
        return composite.composite(self.scores, self.inputs.component_weights)

    @cached_property
    def index(self) -> DataFrame:
        """basket_id, week, index, band_lower, band_upper, regime."""
        return self._stage("stress_index", lambda: composite.stress_index(self.composite))

    # ---- backtest ------------------------------------------------------------
    @cached_property
    def growth(self) -> DataFrame:
        return backtest.cumulative_return(self.market)

    @cached_property
    def events(self) -> DataFrame:
        return backtest.stress_events(self.growth)

    def signal_metrics(self, threshold: float | None = None) -> DataFrame:
        t = self.params.signal_threshold if threshold is None else threshold
        return backtest.signal_metrics(self.index, self.events, t, self.params.signal_lookback)

    # ---- report ---------------------------------------------------------------
    @cached_property
    def snapshot(self) -> DataFrame:
        return report.latest_snapshot(self.index, self.scores)

    @cached_property
    def summary(self) -> DataFrame:
        return report.summary(self.snapshot)

    @cached_property
    def delta_sigma(self) -> DataFrame:
        return report.delta_sigma(self.scores)

    @cached_property
    def movers(self) -> DataFrame:
        return report.top_movers(self.delta_sigma)

    @cached_property
    def explanation(self) -> DataFrame:
        return report.explanation(self.index, self.scores, self.movers, self.summary)

    @cached_property
    def coverage(self) -> DataFrame:
        return coverage_check(self)


def coverage_check(m: Monitor) -> DataFrame:
    """basket_id, status, n_weeks: whether each basket could be scored.

    status is the first of no_prices, no_members, no_spread,
    no_weighted_component, empty_index that applies, else ok.
    """
    ids = m.inputs.baskets.select("basket_id").distinct()
    loaded = baskets.loaded_tickers(m.universe, m.close_panel)
    per = loaded.groupBy("basket_id").agg(
        F.count(F.lit(1)).alias("_loaded"), F.count_if(F.col("role") == "member").alias("_members")
    )
    bench = baskets.benchmark_of(m.universe).join(baskets.priced_tickers(m.close_panel), F.col("benchmark") == F.col("ticker"), "left_semi")
    bench = bench.select("basket_id", F.lit(True).alias("_bench_loaded"))
    has_spread = m.macro_rows.select(F.max(F.col("series") == config.SPREAD_SERIES)).scalar()
    has_weight = composite.weighted_components(m.inputs.component_weights).select(F.count(F.lit(1)) > 0).scalar()
    weeks = m.index.groupBy("basket_id").agg(F.count(F.lit(1)).cast("bigint").alias("n_weeks"))
    j = ids.join(per, "basket_id", "left").join(bench, "basket_id", "left").join(weeks, "basket_id", "left")
    status = (
        F.when(F.coalesce(F.col("_loaded"), F.lit(0)) == 0, "no_prices")
        .when(F.coalesce(F.col("_members"), F.lit(0)) == 0, "no_members")
        .when(~F.coalesce(has_spread, F.lit(False)) & F.col("_bench_loaded").isNull(), "no_spread")
        .when(~F.coalesce(has_weight, F.lit(False)), "no_weighted_component")
        .when(F.coalesce(F.col("n_weeks"), F.lit(0)) == 0, "empty_index")
        .otherwise("ok")
    )
    return j.select("basket_id", status.alias("status"), F.coalesce(F.col("n_weeks"), F.lit(0).cast("bigint")).alias("n_weeks"))
