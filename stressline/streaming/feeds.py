"""Streaming upkeep of the curated latest-bar table and of filing metrics.

Both read their raw table as a file stream and keep a keyed table current,
one partition per micro-batch: bars keyed by (ticker, trade_date) under
the dedup order (latest load, then larger bar id), documents keyed by
doc_url under the latest-fetch order.  Documents are reduced to their
four metrics inside the micro-batch, so no text is stored or shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stressline.operators import text
from stressline.sources.prices import clean_ticker
from stressline.sources.store import TableStore
from stressline.streaming.upsert import current_rows, latest_by, run_file_stream

BAR_SCHEMA = (
    "bar_id bigint, ticker string, trade_date date, open double, high double, low double, "
    "close double, volume bigint, feed string, loaded_at timestamp"
)
DOCUMENT_SCHEMA = "doc_url string, cik string, fetched_at timestamp, http_status int, html string"


def _nan_to_null(c: str) -> F.Column:
    return F.when(~F.isnan(c), F.col(c)).alias(c)


def reduce_bars(batch: DataFrame) -> DataFrame:
    b = batch.withColumn("ticker", clean_ticker(F.col("ticker"))).filter(F.col("ticker") != "")
    values = F.struct(
        _nan_to_null("open"), _nan_to_null("high"), _nan_to_null("low"), _nan_to_null("close"), "volume", "bar_id", "loaded_at"
    )
    return latest_by(b, ["ticker", "trade_date"], F.struct("loaded_at", "bar_id"), values)


def price_bars_stream_upsert(spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the bar files in ``source`` into the table under ``root``.

    Returns the current table in the columns of the batch dedup job.
    """
    run_file_stream(spark, source, BAR_SCHEMA, reduce_bars, f"{root}/table", f"{root}/checkpoint", max_files_per_trigger)
    return current_rows(spark, f"{root}/table", ["ticker", "trade_date"]).select("ticker", "trade_date", "w.*", F.col("n").alias("n_deliveries"))


def filing_documents_stream_metrics(
    spark: SparkSession, source: str, lexicon: text.Lexicon, root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the document files in ``source``; returns metrics of usable documents.

    Documents whose latest fetch failed are written to the table ``quarantine``
    under ``root``.
    """

    def reduce(batch: DataFrame) -> DataFrame:
        ok = F.col("http_status") == 200
        counted = text.with_counts(batch.select("doc_url", "cik", "fetched_at", "http_status", "html"), lexicon)
        scored = counted.withColumn("m", F.when(ok, F.struct(*text.metric_columns()))).withColumn("o", text.fetch_order())
        return latest_by(scored.select("doc_url", "cik", "http_status", "m", "o"), ["doc_url"], F.col("o"), F.struct("cik", "http_status", "m"))

    run_file_stream(spark, source, DOCUMENT_SCHEMA, reduce, f"{root}/table", f"{root}/checkpoint", max_files_per_trigger)
    documents = current_rows(spark, f"{root}/table", ["doc_url"]).select("doc_url", "w.*")
    TableStore(spark, root).write("quarantine", documents.filter("http_status <> 200").select("doc_url", "cik", "http_status"))
    return documents.filter("http_status = 200").select("doc_url", "m.*")
