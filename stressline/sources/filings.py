"""Company directory, filing indexes and fetched filing documents."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stressline.functions.columns import bound

DIRECTORY_SCHEMA = "map<string, struct<ticker: string, cik_str: string>>"
INDEX_SCHEMA = (
    "struct<filings: struct<recent: struct<form: array<string>, accessionNumber: array<string>, "
    "primaryDocument: array<string>, reportDate: array<string>, filingDate: array<string>>>>"
)
INDEX_ARRAYS = ("form", "accessionNumber", "primaryDocument", "reportDate", "filingDate")


def company_directory_ingest(directory: DataFrame) -> DataFrame:
    """ticker, cik: one company id per upper-cased ticker.

    Each download is a JSON object of entries; ids are zero-padded to ten
    digits.  When a ticker repeats, the entry from the latest download and,
    within it, the latest position in the object wins.
    """
    entries = directory.select("fetched_at", "payload_id", F.posexplode(F.from_json("content", DIRECTORY_SCHEMA)).alias("pos", "key", "e"))
    ticker = F.upper(F.trim(F.col("e.ticker")))
    raw_cik = F.trim(F.col("e.cik_str"))
    cik = F.when(F.length(raw_cik) >= 10, raw_cik).otherwise(F.lpad(raw_cik, 10, "0"))
    entries = entries.select(ticker.alias("ticker"), cik.alias("cik"), "fetched_at", "payload_id", "pos").filter(
        F.col("ticker").isNotNull() & (F.col("ticker") != "") & F.col("cik").isNotNull() & (F.col("cik") != "")
    )
    return entries.groupBy("ticker").agg(F.max_by("cik", F.struct("fetched_at", "payload_id", "pos")).alias("cik"))


def _unpadded(cik):
    as_number = cik.try_cast("bigint")
    return F.coalesce(as_number.cast("string"), F.regexp_replace(cik, "^0+(?=.)", ""))


def listed_filings(indexes: DataFrame) -> DataFrame:
    """One row per filing of every index download: cik, fetched_at and the columns below.

    Each body is parsed once, where it is read; only its filings go on.  Positions
    stop at the shortest of the five arrays, and a missing array counts as empty.
    """
    recent = F.from_json("content", INDEX_SCHEMA)["filings"]["recent"]

    def filings(r):
        n = F.least(*(F.when(r[a].isNull(), F.lit(0)).otherwise(F.size(r[a])) for a in INDEX_ARRAYS))
        return F.slice(F.arrays_zip(*(r[a].alias(a) for a in INDEX_ARRAYS)), F.lit(1), n)

    rows = indexes.select("cik", "fetched_at", F.posexplode(bound(recent, filings)).alias("pos", "f"))
    form, accession, document, report_date, filing_date = (F.col("f")[a] for a in INDEX_ARRAYS)
    doc_url = F.concat(F.lit("archives/data/"), _unpadded(F.col("cik")), F.lit("/"), F.replace(accession, F.lit("-"), F.lit("")), F.lit("/"), document)
    return rows.select(
        "cik",
        "fetched_at",
        F.col("pos").cast("bigint").alias("pos"),
        form.alias("form"),
        accession.alias("accession"),
        document.alias("primary_document"),
        report_date.alias("report_date"),
        filing_date.alias("filing_date"),
        doc_url.alias("doc_url"),
    )


def filing_index_ingest(indexes: DataFrame) -> DataFrame:
    """One row per listed filing of each company's latest index download.

    Columns: cik, pos, form, accession, primary_document, report_date,
    filing_date, doc_url; pos 0 is the newest filing.  Filings of older downloads
    and copies are dropped after parsing, so no body is shuffled.
    """
    latest = indexes.groupBy("cik").agg(F.max("fetched_at").alias("fetched_at"))
    rows = listed_filings(indexes).join(latest, ["cik", "fetched_at"], "left_semi")
    return rows.dropDuplicates(["cik", "pos"]).drop("fetched_at")


def _latest_fetch_order():
    """Latest fetch first; at equal times a successful fetch, then the longer body.

    The body's hash breaks any remaining tie, so the choice never depends
    on row order.
    """
    return F.struct(
        "fetched_at", (F.col("http_status") == 200).alias("ok"), F.length("html").alias("len"), F.xxhash64("html").alias("h")
    )


@dataclass
class DocumentText:
    rows: DataFrame
    """doc_url, cik, html of documents whose latest fetch succeeded."""
    quarantine: DataFrame
    """doc_url, cik, http_status of documents whose latest fetch failed."""


def filing_document_text(documents: DataFrame) -> DocumentText:
    """Pick the latest fetch of every document and set aside failed ones."""
    latest = documents.groupBy("doc_url").agg(
        F.max_by(F.struct("cik", "http_status", "html"), _latest_fetch_order()).alias("w")
    )
    flat = latest.select("doc_url", F.col("w.cik").alias("cik"), F.col("w.http_status").alias("http_status"), F.col("w.html").alias("html"))
    rows = flat.filter(F.col("http_status") == 200).select("doc_url", "cik", "html")
    # Worked out apart from the texts, so that only short columns are shuffled for it.
    status = documents.select("doc_url", "cik", "http_status", _latest_fetch_order().alias("o")).groupBy("doc_url").agg(F.max_by(F.struct("cik", "http_status"), "o").alias("w"))
    quarantine = status.select("doc_url", "w.cik", "w.http_status").filter(F.col("http_status") != 200)
    return DocumentText(rows=rows, quarantine=quarantine)
