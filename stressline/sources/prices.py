"""Price inputs: feed bars, CSV downloads and the curated daily close panel.

Feed bars arrive several times per (ticker, trade_date): re-deliveries,
corrections and many feeds for broad benchmarks.  CSV downloads are whole
files per ticker, with varying headers and dirty bodies.  Both reduce to
one close per (ticker, date) with a single keyed aggregation each; no
step collects a ticker's history into one task.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stressline.functions.columns import bound, iso_date, numeric_or_null, strip_ws

PREVIEW_BYTES = 200
DATE_HEADERS = ("date", "data")
CLOSE_HEADERS = ("close", "zamkniecie")


def clean_ticker(c: Column) -> Column:
    """Tickers compare upper-cased with surrounding blanks removed."""
    return F.upper(F.trim(c))


def download_key(ticker: Column) -> Column:
    """Download key of a ticker: lower case, '.' as '-', then '.us'."""
    return F.concat(F.replace(F.lower(ticker), F.lit("."), F.lit("-")), F.lit(".us"))


def _nan_to_null(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


# Above every bar id, so that the load time decides first.
_ID_RANGE = Decimal(2**64)
# Below every delivery of a feed.
_DOWNLOAD_RANK = Decimal(-(10**37))


def delivery_order(loaded_at: Column, bar_id: Column) -> Column:
    """A number that rises with the load time, then with the bar id.

    Plain numbers let the aggregation hash its keys; structs would make it
    sort all bars.  A missing load time or id comes first.
    """
    time = F.coalesce(F.unix_micros(loaded_at.cast("timestamp")), F.lit(-(10**17))).cast("decimal(38,0)")
    return (time * F.lit(_ID_RANGE) + F.coalesce(bar_id, F.lit(-(2**62)))).cast("decimal(38,0)")


def price_bars_dedup(bars: DataFrame) -> DataFrame:
    """One authoritative bar per (ticker, trade_date).

    The delivery with the latest ``loaded_at`` wins, ties going to the
    larger ``bar_id``; NaN prices become NULL, NULL or zero closes are kept
    as the latest statement.  A hash aggregate with map-side combining, so
    a benchmark delivered by dozens of feeds is pre-reduced before the
    shuffle.
    """
    b = bars.withColumn("ticker", clean_ticker(F.col("ticker"))).filter(F.col("ticker") != "")
    b = b.withColumn("_order", delivery_order(F.col("loaded_at"), F.col("bar_id")))
    values = ("open", "high", "low", "close", "volume", "bar_id", "loaded_at")
    agg = b.groupBy("ticker", "trade_date").agg(*(F.max_by(c, "_order").alias(c) for c in values), F.count(F.lit(1)).alias("n_deliveries"))
    prices = {c: _nan_to_null(F.col(c)) for c in ("open", "high", "low", "close")}
    return agg.withColumns(prices)


LINE_BREAK = r"\r\n|\n|\r"


def _field_count(line: Column) -> Column:
    """Comma-separated fields of a line (trailing empty fields count)."""
    return F.length(line) - F.length(F.replace(line, F.lit(","), F.lit(""))) + 1


def _header_position(fields: Column, names: tuple[str, ...]) -> Column:
    """1-based position of the first of ``names`` found among the header fields, else 0."""
    pos = F.lit(0)
    for name in reversed(names):
        p = F.array_position(fields, name)
        pos = F.when(p > 0, p).otherwise(pos)
    return pos.cast("int")


def with_layout(payloads: DataFrame) -> DataFrame:
    """Adds status, n_rows, header_i, date_pos, close_pos and the body's lines.

    Order of checks: 'empty' (blank 200-byte preview), 'html', 'unparseable'
    (invalid UTF-8, or a later line with more fields than the header),
    'no_rows', 'missing_columns', else 'ok'.  All of it is worked out in the
    row that holds the body, so no body is shuffled.
    """
    text = F.col("content").cast("string")
    body = F.when(F.is_valid_utf8(text), F.regexp_replace(text, "^\ufeff", ""))
    indexed = F.transform(F.split(body, LINE_BREAK), lambda line, i: F.struct(i.alias("i"), line.alias("line")))
    lines = F.coalesce(F.filter(indexed, lambda x: strip_ws(x["line"]) != ""), F.array().cast("array<struct<i: int, line: string>>"))
    preview = strip_ws(F.make_valid_utf8(F.substring(F.col("content"), 1, PREVIEW_BYTES).cast("string")))

    def layout(found: Column) -> Column:
        header = F.get(found, F.lit(0))
        fields = F.transform(F.split(header["line"], ","), lambda f: F.lower(strip_ws(f)))
        return F.struct(
            header["i"].alias("header_i"),
            _field_count(header["line"]).alias("n_fields"),
            F.size(found).alias("n_lines"),
            F.array_max(F.transform(found, lambda x: _field_count(x["line"]))).alias("max_fields"),
            _header_position(fields, DATE_HEADERS).alias("date_pos"),
            _header_position(fields, CLOSE_HEADERS).alias("close_pos"),
            found.alias("lines"),
        )

    d = payloads.withColumn("_l", bound(lines, layout)).withColumn("_preview", preview)
    too_wide = F.coalesce(F.col("_l.max_fields") > F.col("_l.n_fields"), F.lit(False))
    rest = F.col("_l.n_lines") - 1
    status = (
        F.when(F.col("_preview") == "", "empty")
        .when(F.col("_preview").startswith("<") | F.lower(F.col("_preview")).contains("<html"), "html")
        .when(~F.is_valid_utf8(text) | too_wide, "unparseable")
        .when(rest <= 0, "no_rows")
        .when((F.col("_l.date_pos") == 0) | (F.col("_l.close_pos") == 0), "missing_columns")
        .otherwise("ok")
    )
    d = d.withColumn("status", status)
    n_rows = F.when(F.col("status").isin("ok", "missing_columns"), rest).otherwise(0).cast("bigint")
    return d.withColumn("n_rows", n_rows).select(*payloads.columns, "status", "n_rows", "_l.header_i", "_l.date_pos", "_l.close_pos", "_l.lines")


def price_payload_triage(payloads: DataFrame) -> DataFrame:
    """One status row per download: payload_key, fetched_at, status, n_rows."""
    return with_layout(payloads).select("payload_key", "fetched_at", "status", "n_rows")


@dataclass
class CsvIngest:
    rows: DataFrame
    """ticker, date, close: one row per (ticker, date)."""
    quarantine: DataFrame
    """ticker, payload_key, status of tickers whose latest download is unusable."""
    dropped_lines: DataFrame
    """ticker, dropped_lines: data lines dropped for an unparseable date."""


def download_versions(payloads: DataFrame, baskets: DataFrame) -> DataFrame:
    """ticker, payload_key, version, status of every download of a basket ticker.

    ``version`` rises with the time of the download, then its length.
    """
    tickers = baskets.select(clean_ticker(F.col("ticker")).alias("ticker")).filter(F.col("ticker") != "").distinct()
    triaged = with_layout(payloads).select("payload_key", _version().alias("version"), "status")
    return triaged.join(tickers.withColumn("payload_key", download_key(F.col("ticker"))), "payload_key").distinct()


def _version() -> Column:
    return F.struct("fetched_at", F.length("content").alias("len"))


def download_lines(payloads: DataFrame) -> DataFrame:
    """payload_key, version, line_pos, date, close of every data line of usable downloads."""
    ok = with_layout(payloads).filter(F.col("status") == "ok")
    lines = ok.select("payload_key", _version().alias("version"), "header_i", "date_pos", "close_pos", F.explode("lines").alias("l")).filter(F.col("l.i") > F.col("header_i"))
    fields = F.split(F.col("l.line"), ",")
    return lines.select(
        "payload_key",
        "version",
        F.col("l.i").alias("line_pos"),
        iso_date(F.get(fields, F.col("date_pos") - 1)).alias("date"),
        numeric_or_null(F.get(fields, F.col("close_pos") - 1)).alias("close"),
    )


def price_csv_ingest(payloads: DataFrame, baskets: DataFrame) -> CsvIngest:
    """Parse the latest usable CSV download of every basket ticker.

    Downloads are matched to tickers by their key; only the latest download
    per key counts.  Every body is parsed where it is read, and older downloads
    are dropped by their parsed lines, so that no body is shuffled.
    """
    versions = download_versions(payloads, baskets)
    latest = versions.groupBy("ticker", "payload_key").agg(F.max("version").alias("version"))
    quarantine = versions.join(latest, ["ticker", "payload_key", "version"], "left_semi").filter(F.col("status") != "ok").select("ticker", "payload_key", "status")
    # Copies of one download give equal lines, which the aggregations below merge.
    parsed = download_lines(payloads).join(latest, ["payload_key", "version"])
    dropped = parsed.groupBy("ticker").agg(F.count_distinct(F.when(F.col("date").isNull(), F.col("line_pos"))).cast("bigint").alias("dropped_lines"))
    rows = (
        parsed.filter(F.col("date").isNotNull())
        .groupBy("ticker", "date")
        .agg(F.max_by("close", "line_pos").alias("close"))
    )
    return CsvIngest(rows=rows, quarantine=quarantine, dropped_lines=dropped)


def _deliveries(bars: DataFrame, downloads: DataFrame) -> DataFrame:
    """ticker, date, close, rank, loaded_at of feed bars and CSV rows; the highest rank counts."""
    feed = bars.select(
        clean_ticker(F.col("ticker")).alias("ticker"),
        F.col("trade_date").alias("date"),
        _nan_to_null(F.col("close")).alias("close"),
        delivery_order(F.col("loaded_at"), F.col("bar_id")).alias("rank"),
        "loaded_at",
    ).filter(F.col("ticker") != "")
    dl = downloads.select("ticker", "date", "close", F.lit(_DOWNLOAD_RANK).cast("decimal(38,0)").alias("rank"))
    return feed.unionByName(dl, allowMissingColumns=True)


def daily_close_panel(bars: DataFrame, downloads: DataFrame) -> DataFrame:
    """One curated close per (ticker, date) from feed bars and CSV rows.

    ``downloads`` is the ``rows`` table of :func:`price_csv_ingest`.  Raw
    bars and CSV rows meet in a single keyed aggregation: a feed delivery
    always outranks a download, and among deliveries the latest load wins,
    exactly as in :func:`price_bars_dedup`.
    """
    agg = _deliveries(bars, downloads).groupBy("ticker", "date").agg(F.max_by("close", "rank").alias("close"), F.max("rank").alias("rank"))
    source = F.when(F.col("rank") > _DOWNLOAD_RANK, "feed").otherwise("download")
    return agg.select("ticker", "date", "close", source.alias("source"))


def closes_by_cutoff(bars: DataFrame, downloads: DataFrame, cutoff: Column) -> DataFrame:
    """The closes of :func:`daily_close_panel` with and without the bars loaded after ``cutoff``.

    ticker, date, close, in_time, revised, close_before: ``in_time`` tells whether the earlier
    bars and the downloads have the date at all, and ``revised`` whether their close is another,
    ``close_before``, which is NULL elsewhere.  The bars are read and sent once for both.
    """
    rows = _deliveries(bars, downloads)
    is_download = F.col("rank") == F.lit(_DOWNLOAD_RANK).cast("decimal(38,0)")
    in_time = is_download | F.coalesce(F.col("loaded_at") <= cutoff, F.lit(False))
    closes = rows.withColumn("in_time", in_time).groupBy("ticker", "date").agg(
        F.max_by("close", "rank").alias("close"),
        F.max("in_time").alias("in_time"),
        F.max_by("close", F.when(F.col("in_time"), F.col("rank"))).alias("before"),
    )
    revised = F.col("in_time") & ~F.col("close").eqNullSafe(F.col("before"))
    return closes.select("ticker", "date", "close", "in_time", revised.alias("revised"), F.when(revised, F.col("before")).alias("close_before"))


def price_feed_quality(bars: DataFrame) -> DataFrame:
    """Per-ticker validation counts for the bar feed.

    Two aggregation levels, both keyed: per (ticker, trade_date) first,
    then per ticker, so a ticker's history is never gathered in one place.
    """
    b = bars.select(
        clean_ticker(F.col("ticker")).alias("ticker"),
        F.col("ticker").alias("raw"),
        "trade_date",
        "close",
        "loaded_at",
    )
    late_cut = (F.unix_date("trade_date").cast("bigint") + 3) * F.lit(86_400_000_000)
    good_close = F.when(~F.isnan("close"), F.col("close"))
    per_day = b.groupBy("ticker", "trade_date").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(good_close).alias("lo"),
        F.max(good_close).alias("hi"),
        F.count_if(F.col("close").isNull()).alias("n_null"),
        F.count_if(F.isnan("close")).alias("n_nan"),
        F.count_if(F.col("close") <= 0).alias("n_nonpos"),
        F.count_if(F.unix_micros("loaded_at") > late_cut).alias("n_late"),
    )
    weekend = F.dayofweek("trade_date").isin(1, 7)
    per_ticker = per_day.groupBy("ticker").agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_days"),
        F.count_if(F.col("n") > 1).cast("bigint").alias("n_redelivered"),
        F.count_if(F.col("lo") != F.col("hi")).cast("bigint").alias("n_corrected"),
        F.sum("n_null").cast("bigint").alias("n_null_close"),
        F.sum("n_nan").cast("bigint").alias("n_nan_close"),
        F.sum("n_nonpos").cast("bigint").alias("n_nonpositive_close"),
        F.sum("n_late").cast("bigint").alias("n_late"),
        F.sum(F.when(weekend, F.col("n")).otherwise(0)).cast("bigint").alias("n_weekend"),
    )
    variants = b.select("ticker", "raw").distinct().groupBy("ticker").agg(F.count(F.lit(1)).cast("bigint").alias("n_raw_variants"))
    return per_ticker.join(variants, "ticker")
