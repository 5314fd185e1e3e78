"""Divergence features: cross-sectional dispersion and crowding.

Crowding is the mean of the 63-row correlation matrix of the members'
returns.  A cell is valid exactly when both members have 63 returns in the
frame and non-zero variance, so the valid cells form a full square over
the valid members V.  For standardized returns z (sample deviation), the
mean over V x V equals sum_s u(s)^2 / (n - 1) with u(s) the mean of the
members' z on frame row s.  That needs 63 values per member and date rather
than one per member pair, so it grows linearly with basket size.

The 63 values of a frame never leave the task that holds the members: a basket
of up to ``MEMBERS_PER_BUCKET`` tickers sends on one number per date, and only
the parts of a larger one send their sums.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stressline import config
from stressline.operators.panel import MEMBERS_PER_BUCKET


def member_dates(xs: DataFrame, *more: str) -> DataFrame:
    """(basket_id, date) where at least one available member has a return."""
    return xs.filter("is_member_date").select("basket_id", "date", "ai_dispersion", *more)


def dispersion(xs: DataFrame) -> DataFrame:
    """basket_id, date, ai_dispersion on member dates (NULL below two returns)."""
    return member_dates(xs).select("basket_id", "date", "ai_dispersion")


def add_frames(total: np.ndarray, members: np.ndarray, series: np.ndarray, has: np.ndarray, asked: np.ndarray, n: int) -> None:
    """Add one member's standardized frames to ``total`` and count it in ``members``, on the dates where it is valid.

    ``asked`` tells for every frame of ``n`` rows whether it is wanted.
    """
    if has.sum() < n or not len(asked):
        return
    known = np.concatenate([[0], np.cumsum(has)])
    changes = np.concatenate([[0], np.cumsum(series[1:] != series[:-1])])
    ends = np.flatnonzero(asked & (known[n:] - known[:-n] == n) & (changes[n - 1 :] > changes[: len(changes) - n + 1]))
    if not len(ends):
        return
    frames = np.lib.stride_tricks.sliding_window_view(series, n)[ends]
    frames -= frames.mean(axis=1, keepdims=True)
    frames /= np.sqrt(np.square(frames).sum(axis=1, keepdims=True) / (n - 1))
    ends += n - 1
    if ends[-1] - ends[0] == len(ends) - 1:
        total[ends[0] : ends[-1] + 1] += frames
    else:
        total[ends] += frames
    members[ends] += 1


def _frame_sums(n: int):
    """Adds up the standardized frames of the members of one bucket, for every date.

    Gives (basket_id, date, pos, total, members) rows: the sum of the valid members'
    values on each frame row.  Where the bucket holds the whole basket, one row has
    the length of the mean frame instead, which is all that crowding needs of it.
    """

    def add_up(returns: pa.Table, days: pa.Table) -> pa.Table:
        def cells(rows: pa.Table) -> np.ndarray:
            return (rows["run"].to_numpy().astype(np.int64) << 32) + rows["day"].to_numpy()

        days = days.take(np.argsort(cells(days), kind="stable"))
        cell, run, wanted = cells(days), days["run"].to_numpy(), days["wanted"].to_numpy()
        total, members = np.zeros((len(cell), n)), np.zeros(len(cell))
        # Frames lie within one run and end on a date that is asked for.
        asked = wanted[n - 1 :] & (run[n - 1 :] == run[: max(len(run) - n + 1, 0)])

        order = np.argsort(returns["ord"].to_numpy(), kind="stable")
        place, ret = np.searchsorted(cell, cells(returns))[order], returns["ret"].to_numpy()[order]
        borders = np.flatnonzero(np.diff(returns["ord"].to_numpy()[order])) + 1
        for at, values in zip(np.split(place, borders), np.split(ret, borders)):
            series, has = np.zeros(len(cell)), np.zeros(len(cell), bool)
            series[at], has[at] = values, True
            add_frames(total, members, series, has, asked, n)

        found = np.flatnonzero(members)
        total, members = total[found], members[found]
        if len(days) and days["last_bucket"][0].as_py() == 0:
            total, members = np.sqrt(np.square(total / members[:, None]).sum(axis=1, keepdims=True)), np.ones(len(found))
        width = total.shape[1]
        keys = days.select(["basket_id", "date"]).take(np.repeat(found, width))
        pos = np.tile(np.arange(width, dtype=np.int32), len(found))
        return pa.table([*keys.columns, pa.array(pos), pa.array(total.ravel()), pa.array(np.repeat(members, width))], ["basket_id", "date", "pos", "total", "members"])

    return add_up


def crowding_of(
    returns: DataFrame,
    xs: DataFrame,
    n: int = config.CORRELATION_WINDOW,
    together: tuple[str, ...] = ("basket_id",),
    run: Column | int = 0,
    wanted: Column | bool = True,
) -> DataFrame:
    """basket_id, date, ai_crowding_corr of every ``wanted`` date with a valid member.

    Runs of one basket that are short may be worked out ``together``: these expressions
    then name the basket and a group of runs, and the number ``run`` tells them apart.
    """
    keys = [F.expr(c).alias(f"_key{i}") for i, c in enumerate(together)]
    names = [f"_key{i}" for i in range(len(together))]
    day = F.unix_date("date").alias("day")
    held = returns.filter(F.col("is_member") & F.col("ret").isNotNull())
    held = held.select(*keys, F.floor(F.col("ord") / MEMBERS_PER_BUCKET).cast("int").alias("_bucket"), F.lit(run).alias("run"), day, "ord", "ret")
    days = xs.filter("is_member_date").select(*keys, F.explode(F.sequence(F.lit(0), "last_bucket")).alias("_bucket"), F.lit(run).alias("run"), day, F.lit(wanted).alias("wanted"), "last_bucket", "basket_id", "date")
    basket = xs.schema["basket_id"].dataType.simpleString()
    sums = held.groupBy(*names, "_bucket").cogroup(days.groupBy(*names, "_bucket")).applyInArrow(
        _frame_sums(n), f"basket_id {basket}, date date, pos int, total double, members double"
    )
    rows = sums.repartition("basket_id", "date").groupBy("basket_id", "date", "pos").agg((F.sum("total") / F.sum("members")).alias("u"))
    return rows.groupBy("basket_id", "date").agg((F.sum(F.col("u") * F.col("u")) / (n - 1)).alias("ai_crowding_corr"))


def crowding(returns: DataFrame, xs: DataFrame, n: int = config.CORRELATION_WINDOW) -> DataFrame:
    """basket_id, date, ai_crowding_corr on member dates.

    Mean pairwise correlation of the valid members, self-pairs included
    (k uncorrelated members give about 1/k, one valid member gives 1);
    NULL when no member is valid.
    """
    return member_dates(xs).select("basket_id", "date").join(crowding_of(returns, xs, n), ["basket_id", "date"], "left")


def divergence_features(returns: DataFrame, xs: DataFrame, n: int = config.CORRELATION_WINDOW) -> DataFrame:
    """basket_id, date, ai_dispersion, ai_crowding_corr on member dates."""
    return member_dates(xs).join(crowding_of(returns, xs, n), ["basket_id", "date"], "left").select(
        "basket_id", "date", "ai_dispersion", "ai_crowding_corr"
    )
