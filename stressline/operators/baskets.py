"""Basket definitions: the ticker universe, members with prices, checks."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stressline import config
from stressline.sources.prices import clean_ticker


def ticker_universe(baskets: DataFrame) -> DataFrame:
    """Each basket's distinct tickers with role and first-seen order.

    A ticker listed twice keeps the role of its first listing; ``ord``
    numbers the tickers 1, 2, ... by first position.
    """
    b = baskets.select("basket_id", clean_ticker(F.col("ticker")).alias("ticker"), "role", "list_pos")
    g = b.groupBy("basket_id", "ticker").agg(
        F.min("list_pos").alias("first_pos"),
        F.min_by("role", "list_pos").alias("role"),
    )
    ordw = Window.partitionBy("basket_id").orderBy("first_pos", "ticker")
    return g.select(
        "basket_id",
        "ticker",
        "role",
        F.col("first_pos").cast("int").alias("first_pos"),
        F.row_number().over(ordw).cast("int").alias("ord"),
    )


def priced_tickers(panel: DataFrame) -> DataFrame:
    """Distinct tickers with at least one curated close row (NULL closes count)."""
    return panel.select("ticker").distinct()


def loaded_tickers(universe: DataFrame, panel: DataFrame) -> DataFrame:
    """Universe rows (any role) whose ticker has curated price rows."""
    return universe.join(priced_tickers(panel), "ticker", "left_semi")


def available_members(universe: DataFrame, panel: DataFrame) -> DataFrame:
    """Basket members that have any price data: basket_id, ticker."""
    return loaded_tickers(universe, panel).filter(F.col("role") == "member").select("basket_id", "ticker")


def benchmark_of(universe: DataFrame) -> DataFrame:
    """The benchmark of each basket: its first-listed 'benchmark' ticker."""
    bench = universe.filter(F.col("role") == "benchmark")
    return bench.groupBy("basket_id").agg(F.min_by("ticker", "first_pos").alias("benchmark"))


def listed_members(baskets: DataFrame) -> DataFrame:
    """Distinct (basket_id, ticker) of rows listed with role 'member'."""
    return (
        baskets.filter(F.col("role") == "member")
        .select("basket_id", clean_ticker(F.col("ticker")).alias("ticker"))
        .distinct()
    )


def basket_config_check(baskets: DataFrame, panel: DataFrame) -> DataFrame:
    """Every problem of every basket definition: basket_id, issue, detail.

    Issues: repeated_ticker, ticker_needs_cleaning, unknown_role,
    no_benchmark and unpriced_member.  Baskets without problems have no row.
    """
    b = baskets.select("basket_id", "ticker", "role", clean_ticker(F.col("ticker")).alias("clean"))
    repeated = (
        b.groupBy("basket_id", "clean")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1)
        .select("basket_id", F.lit("repeated_ticker").alias("issue"), F.col("clean").alias("detail"))
    )
    dirty = b.filter(F.col("ticker") != F.col("clean")).select(
        "basket_id", F.lit("ticker_needs_cleaning").alias("issue"), F.col("ticker").alias("detail")
    )
    role = b.filter(~F.col("role").isin(*config.ROLES)).select(
        "basket_id", F.lit("unknown_role").alias("issue"), F.col("role").alias("detail")
    )
    per_basket = b.groupBy("basket_id").agg(F.max(F.col("role") == "benchmark").alias("has_bench"))
    no_bench = per_basket.filter(~F.col("has_bench")).select(
        "basket_id", F.lit("no_benchmark").alias("issue"), F.lit(None).cast("string").alias("detail")
    )
    unpriced = (
        listed_members(baskets)
        .join(priced_tickers(panel), "ticker", "left_anti")
        .select("basket_id", F.lit("unpriced_member").alias("issue"), F.col("ticker").alias("detail"))
    )
    return repeated.unionByName(dirty).unionByName(role).unionByName(no_bench).unionByName(unpriced).distinct()


def pricing_status(baskets: DataFrame, universe: DataFrame, panel: DataFrame) -> DataFrame:
    """basket_id, status: 'ok', or 'no_prices' / 'no_members' for baskets that cannot be priced."""
    ids = baskets.select("basket_id").distinct()
    per = loaded_tickers(universe, panel).groupBy("basket_id").agg(
        F.count(F.lit(1)).alias("_loaded"), F.count_if(F.col("role") == "member").alias("_members")
    )
    status = (
        F.when(F.coalesce(F.col("_loaded"), F.lit(0)) == 0, "no_prices")
        .when(F.coalesce(F.col("_members"), F.lit(0)) == 0, "no_members")
        .otherwise("ok")
    )
    return ids.join(per, "basket_id", "left").select("basket_id", status.alias("status"))


@dataclass
class CompanyLookup:
    rows: DataFrame
    """ticker, cik, known: one row per member ticker."""
    unknown: DataFrame
    """ticker: member tickers the directory does not know."""


def company_lookup(baskets: DataFrame, directory: DataFrame) -> CompanyLookup:
    """Map member tickers to company ids; report the ones the directory lacks.

    ``directory`` is the (ticker, cik) table of company_directory_ingest.
    Benchmarks and context tickers are not looked up.
    """
    tickers = listed_members(baskets).select("ticker").distinct()
    rows = tickers.join(directory, "ticker", "left").select(
        "ticker", "cik", F.col("cik").isNotNull().alias("known")
    )
    return CompanyLookup(rows=rows, unknown=rows.filter(~F.col("known")).select("ticker"))
