"""Lexicon counts and language metrics of filing documents.

Text is lower-cased with every run of Unicode white space turned into one
blank; tags and entities stay in.  Each lexicon term is counted as
non-overlapping plain-substring occurrences scanning left to right, via
the length lost when the term is removed, so no regex is compiled per
term.  All of it is per-row JVM expressions: documents are reduced to a
few numbers where they are read, before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stressline import config
from stressline.functions.columns import UNICODE_WS, bound

@dataclass(frozen=True)
class Lexicon:
    """The lexicon's terms as one array value: array<struct<category, term>>."""

    terms: Column


def read_lexicon(lexicon_terms: DataFrame) -> Lexicon:
    """The lexicon table as a value that Spark gathers where it is used."""
    rows = lexicon_terms.filter(F.col("term") != "").select(F.struct("category", "term").alias("t"))
    return Lexicon(rows.select(F.sort_array(F.collect_list("t"))).scalar())


def lexicon_of(pairs: Iterable[tuple[str, str]]) -> Lexicon:
    """A lexicon from (term, category) pairs."""
    return Lexicon(F.array(*(F.struct(F.lit(c).alias("category"), F.lit(t).alias("term")) for t, c in pairs)))


def clean_text(html: Column) -> Column:
    return F.regexp_replace(F.lower(html), UNICODE_WS, " ")


def word_count(clean: Column) -> Column:
    """Blank-separated non-empty tokens of a cleaned text, at least 1."""
    t = F.trim(clean)
    n = F.when(t == "", F.lit(0)).otherwise(F.char_length(t) - F.char_length(F.replace(t, F.lit(" "), F.lit(""))) + 1)
    return F.greatest(n, F.lit(1)).cast("bigint")


def term_count(clean: Column, term: Column) -> Column:
    """Non-overlapping occurrences of ``term`` in ``clean``."""
    removed = F.char_length(clean) - F.char_length(F.replace(clean, term, F.lit("")))
    return (removed / F.char_length(term)).cast("bigint")


def category_hits(clean: Column, terms: Column) -> Column:
    """array<struct<category, hits>>: one entry per category of the terms."""

    def by_category(counts: Column) -> Column:
        categories = F.array_distinct(F.transform(counts, lambda x: x["category"]))
        return F.transform(categories, lambda c: F.struct(c.alias("category"), hits_of(counts, c).alias("hits")))

    each = lambda text: F.transform(terms, lambda t: F.struct(t["category"].alias("category"), term_count(text, t["term"]).alias("hits")))
    return bound(bound(clean, each), by_category)


def hits_of(hits: Column, category: Column) -> Column:
    """Sum of the hits of one category, 0 if the lexicon lacks it."""
    own = F.filter(hits, lambda x: x["category"].eqNullSafe(category))
    return F.aggregate(own, F.lit(0).cast("bigint"), lambda total, x: total + x["hits"])


def with_counts(docs: DataFrame, lexicon: Lexicon, html_col: str = "html") -> DataFrame:
    """Adds word_count and hits, an array of (category, hits)."""
    counts = lambda clean: F.struct(word_count(clean).alias("word_count"), category_hits(clean, F.col("_terms")).alias("hits"))
    counted = docs.withColumn("_terms", lexicon.terms).withColumn("_c", bound(clean_text(F.col(html_col)), counts))
    return counted.select(*docs.columns, "_c.word_count", "_c.hits")


def fetch_order() -> Column:
    """Latest fetch first; at equal times a successful one, then the longer body, then its hash."""
    return F.struct("fetched_at", (F.col("http_status") == 200).alias("ok"), F.length("html").alias("len"), F.xxhash64("html").alias("h"))


def usable_fetches(documents: DataFrame) -> DataFrame:
    """doc_url, fetch, copies of each document's latest fetch, if it succeeded."""
    copies = documents.groupBy("doc_url", fetch_order().alias("fetch")).agg(F.count(F.lit(1)).alias("copies"))
    latest = copies.groupBy("doc_url").agg(F.max(F.struct("fetch", "copies")).alias("l"))
    return latest.select("doc_url", "l.fetch", "l.copies").filter("fetch.ok")


def usable_counts(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """doc_url, cik, word_count, hits of every document whose latest fetch succeeded.

    Each fetched row is counted where it is read; only its counts travel
    through the latest-fetch aggregation, so no document text is shuffled.
    """
    counted = with_counts(documents.select("doc_url", "cik", "fetched_at", "http_status", "html"), lexicon)
    counted = counted.select("doc_url", fetch_order().alias("o"), F.struct("cik", "http_status", "word_count", "hits").alias("v"))
    latest = counted.groupBy("doc_url").agg(F.max_by("v", "o").alias("w"))
    return latest.filter(F.col("w.http_status") == 200).select("doc_url", "w.cik", "w.word_count", "w.hits")


def lexicon_counts(counts: DataFrame) -> DataFrame:
    """doc_url, category, hits, word_count for every counted document and category of the lexicon."""
    return counts.select("doc_url", "word_count", F.explode("hits").alias("h")).select("doc_url", "h.category", "h.hits", "word_count")


def metric_columns() -> list[Column]:
    """The four language metrics from the columns hits and word_count."""
    hits = {c: hits_of(F.col("hits"), F.lit(c)).cast("double") for c in config.LEXICON_CATEGORIES}

    def per_10k(c: Column) -> Column:
        return (c / F.col("word_count").cast("double")) * 10000

    return [
        per_10k(hits["ai"]).alias("ai_density"),
        ((hits["efficiency"] + 1) / (hits["transform"] + 1)).alias("efficiency_transform_ratio"),
        per_10k(hits["pricing"]).alias("pricing_pressure"),
        per_10k(hits["risk"]).alias("risk_language"),
    ]


def text_metrics(counts: DataFrame) -> DataFrame:
    """doc_url, ai_density, efficiency_transform_ratio, pricing_pressure, risk_language."""
    return counts.select("doc_url", *metric_columns())


METRICS = ("ai_density", "efficiency_transform_ratio", "pricing_pressure", "risk_language")


def document_metrics(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """doc_url, cik and the four metrics of every document whose latest fetch succeeded."""
    return usable_counts(documents, lexicon).select("doc_url", "cik", *metric_columns())


__all__ = [
    "Lexicon",
    "METRICS",
    "clean_text",
    "document_metrics",
    "lexicon_counts",
    "lexicon_of",
    "read_lexicon",
    "term_count",
    "text_metrics",
    "usable_counts",
    "usable_fetches",
    "with_counts",
    "word_count",
]
