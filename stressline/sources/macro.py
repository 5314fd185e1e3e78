"""Macro series downloads (JSON observation lists) to (series, date, value)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stressline.functions.columns import iso_date, numeric_or_null

OBSERVATIONS_SCHEMA = "struct<observations: array<struct<date: string, value: string>>>"


@dataclass
class MacroIngest:
    rows: DataFrame
    """series, date, value: one row per (series, date)."""
    skipped: DataFrame
    """series, reason ('not_json', 'no_observations' or 'empty') of series yielding nothing."""


def macro_json_ingest(payloads: DataFrame) -> MacroIngest:
    """Flatten each series' latest download into one value per date.

    Values that are not numeric (the '.' marker, empty, NaN) become NULL;
    unparseable dates are dropped; a repeated date keeps its last
    observation.  Series are named by ``series_name``, not the provider id.
    Each body is parsed and exploded where it is read; observations of older
    downloads are dropped afterwards, so that no body is shuffled.
    """
    latest = payloads.groupBy("series_name").agg(F.max("fetched_at").alias("fetched_at")).withColumnRenamed("series_name", "series")
    obs = F.from_json("content", OBSERVATIONS_SCHEMA)["observations"]
    reason = (
        F.when(F.get_json_object("content", "$").isNull(), "not_json")
        .when(obs.isNull(), "no_observations")
        .when(F.size(obs) == 0, "empty")
    )
    current = lambda rows: rows.join(latest, ["series", "fetched_at"], "left_semi")
    named = [F.col("series_name").alias("series"), "fetched_at"]
    skipped = current(payloads.select(*named, reason.alias("reason")).filter(F.col("reason").isNotNull())).select("series", "reason").distinct()
    cells = payloads.select(*named, F.posexplode(obs).alias("pos", "o"))
    cells = cells.select("series", "fetched_at", "pos", iso_date(F.col("o.date")).alias("date"), numeric_or_null(F.col("o.value")).alias("value"))
    rows = current(cells.filter(F.col("date").isNotNull())).groupBy("series", "date").agg(F.max_by("value", "pos").alias("value"))
    return MacroIngest(rows=rows, skipped=skipped)


def macro_values_when_public(releases: DataFrame) -> DataFrame:
    """series, date, value: the newest observation of each series that was public on a day.

    A release counts from the day it came out, if no later observation was
    public by then; missing values are no news.  As a release may fall on a day
    without trading, its value also stands on the following days, up to the
    next one or a week.  Rows without a series, a date or a release time are
    left out.  Releases are reduced to one row per series and day first.
    """
    day = F.to_date("released_at")
    news = releases.select(
        F.col("series_name").alias("series"), "obs_date", "released_at", "release_id", day.alias("day"), numeric_or_null(F.col("value")).alias("value")
    ).dropna(subset=["series", "obs_date", "day", "value"])
    newest = F.struct("obs_date", "released_at", "release_id")
    daily = news.groupBy("series", "day").agg(F.max("obs_date").alias("obs_date"), F.max_by("value", newest).alias("value"))
    by_day = Window.partitionBy("series").orderBy("day")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    current = daily.withColumn("latest", F.max("obs_date").over(so_far)).where("obs_date = latest")
    until = F.least(F.date_add("day", 6), F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), F.date_add("day", 6)))
    return current.withColumn("until", until).select("series", F.explode(F.sequence("day", "until")).alias("date"), "value")
