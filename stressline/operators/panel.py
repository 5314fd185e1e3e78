"""Basket price panels, simple returns and the per-date cross-section.

A basket's calendar is every date on which one of its loaded tickers has
a curated row.  The panel is dense on that calendar (missing prices are
NULL), so a lag over it sees the same gaps the calendar has: one missing
price blanks two returns.

Shuffle plan: the curated closes meet the few listed tickers, and one
shuffle by (basket, ticker) fills the gaps and forms the returns.  The
cross-section is one group-by per (basket, date).  A
basket with very many tickers is spread over many tasks at every step; only
its per-date series (bounded by the calendar length) is ever ordered within
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stressline import config
from stressline.operators.baskets import benchmark_of

# Members whose correlation frames are added up in one task.  A basket of more
# tickers is cut into parts of this size.
MEMBERS_PER_BUCKET = 128


def listed_tickers(universe: DataFrame) -> DataFrame:
    """basket_id, ticker, role, first_pos, is_bench of every listed ticker."""
    is_bench = F.coalesce(F.col("ticker") == F.col("benchmark"), F.lit(False)).alias("is_bench")
    return universe.join(benchmark_of(universe), "basket_id", "left").select("basket_id", "ticker", "role", "first_pos", is_bench)


def basket_closes(universe: DataFrame, panel: DataFrame) -> DataFrame:
    """The curated closes of every basket's tickers, with the columns of :func:`listed_tickers`."""
    return panel.select("ticker", "date", "close").join(listed_tickers(universe), "ticker")


def returns_panel(universe: DataFrame, panel: DataFrame) -> DataFrame:
    """:func:`returns_of` the tickers of ``universe`` in the curated daily close panel."""
    return returns_of(basket_closes(universe, panel))


def returns_of(closes: DataFrame) -> DataFrame:
    """All loaded tickers of a basket on the basket's own calendar, with simple returns.

    ``closes`` comes from :func:`basket_closes`; baskets with no loaded ticker have
    no rows.  Columns: basket_id, date, ticker, role, ord, close, ret, is_member,
    is_bench.  ``ord`` numbers a basket's loaded tickers 0, 1, ... in list order.
    ``ret`` is close over the previous calendar row's close, minus one;
    NULL on the first date, when either close is NULL, or when the previous
    close is 0.

    Closes and empty cells meet in one shuffle by basket and ticker, which also
    serves the returns.  The hints keep the tickers of many runs from being
    broadcast: how many there are can't be told from the size of the files.
    """
    place = F.row_number().over(Window.partitionBy("basket_id").orderBy("first_pos", "ticker")) - 1
    loaded = closes.select("basket_id", "ticker", "role", "first_pos", "is_bench").distinct().withColumn("ord", place)
    calendar = closes.select("basket_id", "date").distinct().groupBy("basket_id").agg(F.collect_list("date").alias("dates"))
    cells = loaded.join(calendar.hint("merge"), "basket_id").select("basket_id", "ticker", F.explode("dates").alias("date"), F.lit(None).cast("double").alias("close"))
    grid = closes.select("basket_id", "ticker", "date", "close").unionAll(cells).repartition("basket_id", "ticker")
    grid = grid.groupBy("basket_id", "ticker", "date").agg(F.max("close").alias("close"))
    w = Window.partitionBy("basket_id", "ticker").orderBy("date")
    grid = grid.withColumn("ret", F.try_divide(F.col("close"), F.lag("close").over(w)) - 1)
    return grid.join(loaded.hint("merge"), ["basket_id", "ticker"]).select(
        "basket_id", "date", "ticker", "role", "ord", "close", "ret", (F.col("role") == "member").alias("is_member"), "is_bench"
    )


def simple_returns(returns: DataFrame) -> DataFrame:
    return returns.select("basket_id", "date", "ticker", "ret")


def cross_section(returns: DataFrame) -> DataFrame:
    """One row per (basket_id, date) of the calendar with every per-date figure.

    member_return / member_price: means of the non-NULL member returns and
    closes; ai_dispersion: their sample deviation (two values needed);
    bench_return: the benchmark's return, or, only when the benchmark has
    no data at all, the mean return of every loaded ticker; flags for
    return dates (any loaded ticker has a return), member dates (a member
    has one), whether the basket has members at all, and the number of the last
    part into which its size cuts it.
    """
    m = F.col("is_member")
    # Rows of one date lie in many files: sending them on as they are is less than sending partial sums.
    rows = returns.select("basket_id", "date", "close", "ret", "is_member", "is_bench", "ord").repartition("basket_id", "date")
    xs = rows.groupBy("basket_id", "date").agg(
        F.avg(F.when(m, F.col("ret"))).alias("member_return"),
        F.avg(F.when(m, F.col("close"))).alias("member_price"),
        F.stddev_samp(F.when(m, F.col("ret"))).alias("ai_dispersion"),
        F.count(F.when(m, F.col("ret"))).alias("n_member_returns"),
        F.max(m).alias("has_member"),
        F.max(F.when(F.col("is_bench"), F.col("ret"))).alias("bench_own"),
        F.max(F.col("is_bench")).alias("has_bench"),
        F.avg("ret").alias("all_mean"),
        F.count("ret").alias("n_returns"),
        F.max("ord").alias("last_ord"),
    )
    return xs.select(
        "basket_id",
        "date",
        "member_return",
        "member_price",
        "ai_dispersion",
        "has_member",
        (F.col("n_returns") > 0).alias("is_return_date"),
        (F.col("n_member_returns") > 0).alias("is_member_date"),
        F.when(F.col("has_bench"), F.col("bench_own")).otherwise(F.col("all_mean")).alias("bench_return"),
        (~F.col("has_bench")).alias("used_fallback"),
        F.floor(F.col("last_ord") / MEMBERS_PER_BUCKET).cast("int").alias("last_bucket"),
    )


def basket_mean(xs: DataFrame) -> DataFrame:
    """basket_id, date, member_return, member_price for baskets with members."""
    return xs.filter("has_member").select("basket_id", "date", "member_return", "member_price")


def benchmark_return(xs: DataFrame) -> DataFrame:
    """basket_id, date, bench_return, used_fallback on return dates."""
    return xs.filter("is_return_date").select("basket_id", "date", "bench_return", "used_fallback")


def last_trading_date(panel: DataFrame, returns: DataFrame) -> DataFrame:
    """Latest date with a non-NULL close, per ticker and per basket.

    scope 'ticker' rows come from the curated panel, scope 'basket' rows
    from each basket's price panel.
    """
    t = panel.filter(F.col("close").isNotNull()).groupBy("ticker").agg(F.max("date").alias("last_date"))
    b = returns.filter(F.col("close").isNotNull()).groupBy("basket_id").agg(F.max("date").alias("last_date"))
    return t.select(F.lit("ticker").alias("scope"), F.col("ticker").alias("id"), "last_date").unionByName(
        b.select(F.lit("basket").alias("scope"), F.col("basket_id").alias("id"), "last_date")
    )


def basket_candidates(universe: DataFrame, panel: DataFrame, xs: DataFrame, n: int = 10, rows: int = config.TRADING_DAYS_PER_YEAR) -> DataFrame:
    """basket_id, rank, ticker, corr, n_dates: the outside tickers that move most like each basket.

    Returns are compared over the last ``rows`` dates of the basket's calendar, of which
    half must have both.  Benchmarks and context tickers of any basket are no candidates.
    Baskets mostly share their dates, so returns are formed once per pair of
    neighbouring dates, and stay with their ticker while they meet the baskets.
    """
    by_date = Window.partitionBy("basket_id").orderBy("date")
    dated = xs.filter("has_member").select("basket_id", "date", "member_return", F.lag("date").over(by_date).alias("before"))
    newest = F.row_number().over(Window.partitionBy("basket_id").orderBy(F.desc("date")))
    frame = dated.withColumn("place", newest).filter((F.col("place") <= rows) & F.col("member_return").isNotNull() & F.col("before").isNotNull()).drop("place")

    excluded = universe.filter("role <> 'member'").select("ticker").distinct()
    closes = panel.filter("close IS NOT NULL").select("ticker", "date", "close").join(excluded, "ticker", "left_anti")
    steps = closes.join(frame.select("date", "before").distinct(), "date")
    earlier = closes.select("ticker", F.col("date").alias("before"), F.col("close").alias("start"))
    returns = steps.join(earlier, ["ticker", "before"]).select("ticker", "date", "before", (F.try_divide("close", "start") - 1).alias("ret")).filter("ret IS NOT NULL")

    both = returns.join(frame, ["date", "before"]).groupBy("basket_id", "ticker").agg(
        F.count(F.lit(1)).alias("n_dates"),
        F.try_divide(F.covar_pop("ret", "member_return"), F.stddev_pop("ret") * F.stddev_pop("member_return")).alias("corr"),
        ((F.min("ret") < F.max("ret")) & (F.min("member_return") < F.max("member_return"))).alias("varies"),
    )
    outside = both.filter((F.col("n_dates") >= rows // 2) & F.col("varies")).join(universe.select("basket_id", "ticker"), ["basket_id", "ticker"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("basket_id").orderBy(F.desc("corr"), "ticker"))
    return outside.withColumn("rank", rank).filter(F.col("rank") <= n).select("basket_id", "rank", "ticker", "corr", "n_dates")
