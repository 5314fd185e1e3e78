"""Every per-date figure of a basket in one pass over its closes.

A basket's closes are a table of its tickers by its dates.  One shuffle brings
them together; returns, cross-section and correlation frames are then formed where
they lie, and only one row per date is sent on.  This holds for baskets of up to
``MEMBERS_PER_BUCKET`` listed tickers; larger ones are spread over many tasks by
:func:`panel.returns_of`.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stressline import config
from stressline.operators import panel
from stressline.operators.divergence import add_frames, crowding_of

TYPES = (
    ("date", pa.date32()),
    ("member_return", pa.float64()),
    ("member_price", pa.float64()),
    ("ai_dispersion", pa.float64()),
    ("has_member", pa.bool_()),
    ("is_return_date", pa.bool_()),
    ("is_member_date", pa.bool_()),
    ("bench_return", pa.float64()),
    ("used_fallback", pa.bool_()),
    ("ai_crowding_corr", pa.float64()),
)
SQL_NAMES = {pa.date32(): "date", pa.float64(): "double", pa.bool_(): "boolean"}
COLUMNS = ", ".join(f"{name} {SQL_NAMES[kind]}" for name, kind in TYPES)


def _mean(values: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean of the known values of each date, and how many there are."""
    n = known.sum(axis=0)
    return np.where(known, values, 0.0).sum(axis=0) / n, n


def _deviation(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Sample deviation of the known values of each date; exactly 0 where all are equal."""
    n = known.sum(axis=0)
    first = values[known.argmax(axis=0), np.arange(values.shape[1])]
    apart = np.where(known, values - first, 0.0)
    return np.sqrt(np.where(known, np.square(apart - apart.sum(axis=0) / n), 0.0).sum(axis=0) / (n - 1))


def _crowding(ret: np.ndarray, known: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean correlation of the members (rows) on each date, and on which dates it exists."""
    dates = np.flatnonzero(known.any(axis=0))
    total, members = np.zeros((len(dates), n)), np.zeros(len(dates))
    asked = np.ones(max(len(dates) - n + 1, 0), bool)
    for values, has in zip(ret[:, dates], known[:, dates]):
        add_frames(total, members, np.where(has, values, 0.0), has, asked, n)
    crowding, exists = np.zeros(ret.shape[1]), np.zeros(ret.shape[1], bool)
    crowding[dates] = np.square(np.sqrt(np.square(total / members[:, None]).sum(axis=1))) / (n - 1)
    # A member alone correlates with itself; rounding would pass for movement once scored.
    crowding[dates[members == 1]] = 1.0
    exists[dates] = members > 0
    return crowding, exists


def _figures(close: np.ndarray, listed: np.ndarray, member: np.ndarray, bench: np.ndarray, day: np.ndarray, n: int) -> list[pa.Array]:
    """The columns of one basket: ``close`` has a row per ticker, ``listed`` tells which cells have a curated row."""
    on = listed.any(axis=0)
    close, day = close[:, on], day[on]
    has = ~np.isnan(close)
    ret, known = np.zeros(close.shape), np.zeros(close.shape, bool)
    ret[:, 1:] = close[:, 1:] / close[:, :-1] - 1
    known[:, 1:] = has[:, 1:] & has[:, :-1] & (close[:, :-1] != 0)

    member_return, n_members = _mean(ret[member], known[member])
    member_price, n_prices = _mean(close[member], has[member])
    bench_return, n_bench = _mean(ret[bench], known[bench]) if bench.any() else _mean(ret, known)
    deviation = _deviation(ret[member], known[member]) if member.any() else member_return
    crowding, crowded = _crowding(ret[member], known[member], n)

    def always(value: bool) -> pa.Array:
        return pa.array(np.full(len(day), value))

    return [
        pa.array(day, pa.int32()).cast(pa.date32()),
        pa.array(member_return, mask=n_members == 0),
        pa.array(member_price, mask=n_prices == 0),
        pa.array(deviation, mask=n_members < 2),
        always(bool(member.any())),
        pa.array(known.any(axis=0)),
        pa.array(n_members > 0),
        pa.array(bench_return, mask=n_bench == 0),
        always(not bench.any()),
        pa.array(crowding, mask=~crowded),
    ]


def _days(n: int, each_without: bool):
    def days(rows: pa.Table) -> pa.Table:
        day, date_of = np.unique(rows["day"].to_numpy(), return_inverse=True)
        coded = pc.dictionary_encode(rows["ticker"]).combine_chunks()
        # Tickers in list order, so that sums come out alike in every run.
        first = np.unique(coded.indices.to_numpy(), return_index=True)[1]
        order = np.lexsort((np.array(coded.dictionary.to_pylist(), dtype=object), rows["first_pos"].to_numpy()[first]))
        first, place = first[order], np.argsort(order)[coded.indices.to_numpy()]
        member, bench = (rows[c].to_numpy()[first] for c in ("is_member", "is_bench"))
        close, listed = np.full((len(first), len(day)), np.nan), np.zeros((len(first), len(day)), bool)
        close[place, date_of], listed[place, date_of] = rows["close"].to_numpy(), True
        basket = rows["basket_id"][0].as_py()
        with np.errstate(all="ignore"):
            if not each_without:
                figures = _figures(close, listed, member, bench, day, n)
                return pa.table([pa.array([basket] * len(figures[0]), rows["basket_id"].type), *figures], ["basket_id", *(name for name, _ in TYPES)])
            kind = pa.struct([("basket_id", rows["basket_id"].type), ("without", pa.string())])
            tables = [pa.schema([("basket_id", kind), *TYPES]).empty_table()]
            for i in np.flatnonzero(member):
                kept = np.arange(len(first)) != i
                if kept.any():
                    figures = _figures(close[kept], listed[kept], member[kept], bench[kept], day, n)
                    key = {"basket_id": basket, "without": rows["ticker"][int(first[i])].as_py()}
                    tables.append(pa.table([pa.array([key] * len(figures[0]), kind), *figures], tables[0].schema))
            return pa.concat_tables(tables)

    return days


def _cells(closes: DataFrame, *more: str) -> DataFrame:
    """What a task needs of a basket's closes."""
    return closes.select("basket_id", "ticker", "first_pos", F.unix_date("date").alias("day"), "close", (F.col("role") == "member").alias("is_member"), "is_bench", *more)


def basket_days(closes: DataFrame, n: int = config.CORRELATION_WINDOW, each_without: bool = False) -> DataFrame:
    """One row per (basket_id, date) with the figures of :func:`panel.cross_section` and ai_crowding_corr.

    ``closes`` comes from :func:`panel.basket_closes`, for baskets of up to ``MEMBERS_PER_BUCKET`` tickers.
    With ``each_without`` the rows are those of the baskets that lack one of their priced members
    each, named by a struct of the basket and the ticker ``without`` which it is.
    """
    basket = closes.schema["basket_id"].dataType.simpleString()
    key = f"struct<basket_id: {basket}, without: string>" if each_without else basket
    return _cells(closes).groupBy("basket_id").applyInArrow(_days(n, each_without), f"basket_id {key}, {COLUMNS}")


def basket_days_by_cutoff(closes: DataFrame, n: int = config.CORRELATION_WINDOW) -> DataFrame:
    """The rows of :func:`basket_days` from all closes, and from those known in time, which have ``in_time``.

    ``closes`` has the columns of :func:`prices.closes_by_cutoff` and :func:`panel.listed_tickers`.
    """
    days = _days(n, False)

    def both(rows: pa.Table) -> pa.Table:
        known = rows.filter(rows["in_time"])
        known = known.set_column(known.schema.get_field_index("close"), "close", pc.if_else(known["revised"], known["close_before"], known["close"]))
        tables = [(days(t), in_time) for t, in_time in ((rows, False), (known, True)) if len(t)]
        return pa.concat_tables(t.append_column("in_time", pa.array(np.full(len(t), in_time))) for t, in_time in tables)

    basket = closes.schema["basket_id"].dataType.simpleString()
    return _cells(closes, "in_time", "revised", "close_before").groupBy("basket_id").applyInArrow(both, f"basket_id {basket}, {COLUMNS}, in_time boolean")


def large_basket_days(returns: DataFrame, n: int = config.CORRELATION_WINDOW) -> DataFrame:
    """The rows of :func:`basket_days` for baskets of any size, from their dense returns panel."""
    xs = panel.cross_section(returns)
    crowding = crowding_of(returns, xs, n)
    return xs.drop("last_bucket").join(crowding, ["basket_id", "date"], "left")


def large_baskets(universe: DataFrame) -> DataFrame:
    """basket_id of the baskets that list more tickers than one task takes."""
    return universe.groupBy("basket_id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > panel.MEMBERS_PER_BUCKET).select("basket_id")
