"""Run outputs: stored stage tables, report files and restatements.

Report files are written by Spark's own writers: CSV with a header for the
wide history, JSON lines (NULLs written as ``null``) for summaries and
history, and Parquet for stage tables and explanations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stressline.operators import report
from stressline.plans.monitor import Monitor, coverage_check

CURATED_TABLES = ("prices", "macro", "filing_signals")

TIMESERIES_SCHEMA = (
    "basket_id string, week date, index double, band_lower double, band_upper double, "
    "capital_flow double, revenue_reality double, model_economics double, narrative double, "
    "macro_liquidity double, dispersion double, crowding double, volatility double, "
    "pricing_pressure double, expectation_load double"
)
HISTORY_SCHEMA = "basket_id string, week string, index double, band_lower double, band_upper double"


def write_timeseries_csv(table: DataFrame, path: str) -> DataFrame:
    """Write the wide history as CSV with a header, ordered by basket and week.

    Doubles are written in their shortest round-trip form and NULLs as
    empty fields; blanks and line breaks in names stay.  The rows returned are
    the files read back.
    """
    table.orderBy("basket_id", "week").write.mode("errorifexists").option("header", True).option(
        "dateFormat", "yyyy-MM-dd"
    ).options(ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)
    return table.sparkSession.read.schema(TIMESERIES_SCHEMA).options(header=True, multiLine=True).csv(path)


def history_records(index: DataFrame) -> DataFrame:
    """basket_id, week as 'YYYY-MM-DD', index, band_lower, band_upper."""
    return index.select(
        "basket_id",
        F.date_format("week", "yyyy-MM-dd").alias("week"),
        "index",
        "band_lower",
        "band_upper",
    )


def write_history_json(index: DataFrame, path: str) -> DataFrame:
    """Index history as JSON lines, one set of lines per basket, NULLs kept."""
    records = history_records(index).orderBy("basket_id", "week")
    records.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)
    return index.sparkSession.read.schema(HISTORY_SCHEMA).json(path)


def write_summary_json(summ: DataFrame, path: str) -> None:
    """One JSON record per basket summary, dates as 'YYYY-MM-DD', NULLs kept."""
    out = summ.withColumn("asof", F.date_format("asof", "yyyy-MM-dd"))
    out.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)


def restatement(before: DataFrame, after: DataFrame, tol: float = 1e-9) -> DataFrame:
    """basket_id, week, index_before, index_after where the two runs disagree."""
    a = before.select("basket_id", "week", F.col("index").alias("index_before"))
    b = after.select("basket_id", "week", F.col("index").alias("index_after"))
    j = a.join(b, ["basket_id", "week"], "full")
    differs = (
        F.col("index_before").isNull()
        | F.col("index_after").isNull()
        | (F.abs(F.col("index_before") - F.col("index_after")) > tol)
    )
    return j.filter(differs).select("basket_id", "week", "index_before", "index_after")


def curated_refresh(monitor: Monitor, store, refresh: bool) -> DataFrame:
    """table_name, action, rows for the stored curated tables.

    Only the three curated tables go to the store; anything they depend on
    is recomputed, so a refresh never mixes in older intermediate results.
    """
    monitor.store = store
    monitor.stored = frozenset(CURATED_TABLES)
    monitor.refresh = frozenset(CURATED_TABLES) if refresh else frozenset()
    monitor.close_panel
    monitor.macro_rows
    monitor.filing_signals
    spark = monitor.inputs.spark
    rows = [(name, monitor.actions[name], store.read(name).count()) for name in CURATED_TABLES]
    return spark.createDataFrame(rows, "table_name string, action string, rows bigint")


class WeeklyRun:
    """The weekly run over a table store: every stage committed once."""

    def __init__(self, monitor: Monitor):
        if monitor.store is None:
            raise ValueError("a weekly run needs a table store")
        self.monitor = monitor
        self.store = monitor.store

    def score(self) -> DataFrame:
        """Curated inputs, component scores, index, coverage and backtest tables."""
        m = self.monitor
        m.composite, _ = self.store.build("composite", lambda: m.composite, cluster_by=["basket_id", "week"])
        index = m.index
        self.store.build("coverage", lambda: coverage_check(m))
        self.store.build("backtest", lambda: m.signal_metrics())
        return index

    def report(self, asof: str | None = None) -> DataFrame:
        """Score, then write summary, history, CSV, explanation and chart range.

        With ``asof`` all of them hold only the weeks up to that date.

        Returns basket_id, status, asof, index, regime, n_triggers per basket.
        """
        m = self.monitor
        self.score()
        root = self.store.root
        index, components = m.index, m.scores
        if asof is not None:
            until = F.col("week") <= F.lit(asof).cast("date")
            index, components = index.filter(until), components.filter(until)
        summ, _ = self.store.build("summary", lambda: report.summary(report.latest_snapshot(index, components)))
        movers = lambda: report.top_movers(report.delta_sigma(components))
        expl, _ = self.store.build("explanation", lambda: report.explanation(index, components, movers(), summ))
        chart, _ = self.store.build("chart_range", lambda: report.since_or_all(index))
        self.store.build("chart_components", lambda: components.join(chart, ["basket_id", "week"], "left_semi"))
        write_summary_json(summ, f"{root}/report/summary")
        write_history_json(index, f"{root}/report/history")
        write_timeseries_csv(report.timeseries_table(index, components), f"{root}/report/timeseries")
        expl.write.mode("errorifexists").option("ignoreNullFields", "false").json(f"{root}/report/explanation")
        cov = self.store.read("coverage")
        ok = F.col("status") == "ok"
        j = cov.join(summ, "basket_id", "left").join(expl.select("basket_id", "triggers"), "basket_id", "left")
        return j.select(
            "basket_id",
            "status",
            F.when(ok, F.col("asof")).alias("asof"),
            F.when(ok, F.col("index")).alias("index"),
            F.when(ok, F.col("regime")).alias("regime"),
            F.when(ok, F.size("triggers")).cast("int").alias("n_triggers"),
        )

    def report_until(self, asof: str) -> DataFrame:
        """Write the report of the weeks up to ``asof``; one row per basket that has any.

        basket_id, week, index, regime, n_weeks, top_mover, containment, callout and
        triggers, all of the latest week kept.
        """
        self.report(asof)
        kept = self.monitor.index.filter(F.col("week") <= F.lit(asof).cast("date"))
        weeks = kept.groupBy("basket_id").agg(F.count(F.lit(1)).alias("n_weeks"))
        summ = self.store.read("summary").select("basket_id", "index", "regime")
        why = self.store.read("explanation").select(
            "basket_id", "week", F.get("movers", F.lit(0))["name"].alias("top_mover"), "containment", "callout", "triggers"
        )
        joined = weeks.join(summ, "basket_id").join(why, "basket_id")
        return joined.select("basket_id", "week", "index", "regime", "n_weeks", "top_mover", "containment", "callout", "triggers")
