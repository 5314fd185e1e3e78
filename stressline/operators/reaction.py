"""How share prices moved after reports became public."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stressline import config
from stressline.functions.columns import ffill, iso_date
from stressline.operators.text import METRICS

# Splits of each metric's values, so that no task ranks them all.
RANK_SPLITS = 256


def public_reports(index_rows: DataFrame, eligible: DataFrame, metrics: DataFrame, directory: DataFrame) -> DataFrame:
    """ticker, public and the four metrics of every annual or quarterly report with text."""
    public = index_rows.select("cik", "pos", iso_date(F.col("filing_date")).alias("public")).filter("public IS NOT NULL")
    reports = eligible.select("cik", "pos", "doc_url").join(public, ["cik", "pos"])
    return reports.join(metrics.select("doc_url", *METRICS), "doc_url").join(directory.select("ticker", "cik"), "cik").select("ticker", "public", *METRICS)


def report_cases(reports: DataFrame, panel: DataFrame, universe: DataFrame, rows: int = config.MARKET_WINDOW) -> DataFrame:
    """The four metrics and ``excess`` of every report with prices around it.

    ``excess`` is the share's return from its last price before the report to its
    ``rows``-th price from that day on, less the market's between the same dates.  The
    market is the ticker that most baskets have as benchmark.  Each price knows the
    one before it and the one to measure to, and a report takes both from the next price.
    """
    priced = panel.filter("close IS NOT NULL AND close <> 0").select("ticker", "date", "close")
    by_date = Window.partitionBy("ticker").orderBy("date")
    price = F.struct("date", "close")
    span = F.struct(F.lag(price).over(by_date).alias("start"), F.lead(price, rows - 1).over(by_date).alias("end"))
    spans = priced.select("ticker", "date", span.alias("span"), F.lit(None).alias("metrics"))
    asked = reports.select("ticker", F.col("public").alias("date"), F.lit(None).alias("span"), F.struct(*METRICS).alias("metrics"))
    # Backwards in time, prices of the day itself first.
    backwards = Window.partitionBy("ticker").orderBy(F.desc("date"), F.col("metrics").isNotNull())
    cases = spans.unionAll(asked).withColumn("span", ffill(F.col("span"), backwards)).filter("metrics IS NOT NULL AND span.start IS NOT NULL AND span.end IS NOT NULL")

    benchmarks = universe.filter("role = 'benchmark'").groupBy("ticker").agg(F.countDistinct("basket_id").alias("n"))
    market = benchmarks.orderBy(F.desc("n"), "ticker").limit(1).select("ticker")
    own = priced.join(F.broadcast(market), "ticker").select("date", F.col("close").alias("level"))
    # One row per date of the calendar, each with the market's latest price.
    levels = priced.select("date").distinct().join(own, "date", "left").select("date", ffill(F.col("level"), Window.orderBy("date")).alias("level"))
    at = lambda side: levels.select(F.col("date").alias(f"{side}_date"), F.col("level").alias(f"{side}_level")).filter(f"{side}_level IS NOT NULL")
    cases = cases.select("metrics.*", F.col("span.start.date").alias("start_date"), F.col("span.end.date").alias("end_date"), (F.col("span.end.close") / F.col("span.start.close")).alias("growth"))
    return cases.join(at("start"), "start_date").join(at("end"), "end_date").select(*METRICS, (F.col("growth") - F.col("end_level") / F.col("start_level")).alias("excess"))


def reaction_levels(cases: DataFrame, levels: int = 5) -> DataFrame:
    """metric, level, n_cases, mean_excess, share_down per fifth of each metric's values.

    Equal values share a level, that of the number of smaller ones.  They are added up
    before they are ranked, and ranked in ranges whose sizes are known beforehand.
    """
    metric = F.explode(F.array(*(F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in METRICS)))
    values = cases.select("excess", metric.alias("m")).groupBy("m.metric", "m.value").agg(
        F.count(F.lit(1)).alias("n"), F.sum("excess").alias("excess"), F.count_if(F.col("excess") < 0).alias("down")
    )
    shares = [i / RANK_SPLITS for i in range(1, RANK_SPLITS)]
    splits = values.groupBy("metric").agg(F.percentile_approx("value", shares, 10 * RANK_SPLITS).alias("splits"))
    values = values.join(F.broadcast(splits), "metric").withColumn("part", F.size(F.filter("splits", lambda s: s < F.col("value")))).drop("splits")
    everything = Window.partitionBy("metric")
    parts = values.groupBy("metric", "part").agg(F.sum("n").alias("size"))
    parts = parts.select("metric", "part", (F.sum("size").over(everything.orderBy("part")) - F.col("size")).alias("before"), F.sum("size").over(everything).alias("total"))
    smaller = F.col("before") + F.sum("n").over(Window.partitionBy("metric", "part").orderBy("value")) - F.col("n")
    ranked = values.join(F.broadcast(parts), ["metric", "part"]).withColumn("level", (1 + F.floor(levels * smaller / F.col("total"))).cast("int"))
    return ranked.groupBy("metric", "level").agg(F.sum("n").alias("n_cases"), (F.sum("excess") / F.sum("n")).alias("mean_excess"), (F.sum("down") / F.sum("n")).alias("share_down"))
