"""Corpus jobs: each applies one operator to the tables of a folder."""

from __future__ import annotations

import hashlib
import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stressline.llm.chat import render_conversations
from stressline.llm.common import read
from stressline.llm.contamination import contaminated_words
from stressline.llm.licenses import licence_statements
from stressline.llm.line_runs import without_repeated_runs
from stressline.llm.periodic_runs import collapse_runs
from stressline.llm.personal_data import KINDS, personal_spans
from stressline.llm.piece_counts import count_pieces
from stressline.llm.quality import judge_quality
from stressline.llm.sentence_pieces import load, read_model
from stressline.llm.severity import fit_severity, severity
from stressline.llm.simhash import near_duplicates
from stressline.llm.url_rules import judge_urls

PIECE_MODEL = "piece_bpe_32k.model"

# Which pages to take: host, beginning of the path, verdict.
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def _model_path(tokenizer_folder: str | None) -> str:
    return os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def licence_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document states, and where its plain licence phrases stand."""
    return read(spark, folder, "documents").select("doc_id", licence_statements(F.col("text")).alias("s")).select("doc_id", "s.*")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in ten-word passages of benchmark items."""
    found = contaminated_words(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def piece_round_trip(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Length and digest of each document's piece ids, and the digest of the text decoded from them."""
    model = read_model(_model_path(tokenizer_folder))

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pd.Series) -> pd.DataFrame:
        m = load(model)
        numbers = list(map(str, range(len(m.pieces))))
        rows = []
        for text in texts:
            ids = [*m.encode(text or ""), m.end_id]
            joined = " ".join([numbers[i] for i in ids])
            rows.append((len(ids), hashlib.sha256(joined.encode()).hexdigest(), hashlib.sha256(m.decode(ids).encode()).hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return read(spark, folder, "documents").select("doc_id", digests("text").alias("d")).select("doc_id", "d.*")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of each document and the least id among those linked to it."""
    found = near_duplicates(read(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def toxic_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of toxic language in each document."""
    documents = read(spark, folder, "documents")
    model = fit_severity(documents, read(spark, folder, "labels"))
    return documents.select("doc_id", severity(F.col("text"), model).alias("s")).select("doc_id", "s.severity", "s.toxic")


def repeated_lines_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the line runs that stand earlier in the corpus."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    return without_repeated_runs(documents).withColumn("n_chars", F.length("text").cast("long"))


def maximal_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged conversation that begins no longer one, rendered as one text."""
    return render_conversations(read(spark, folder, "conversations"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of each document and whether it is kept."""
    return judge_quality(read(spark, folder, "documents"), read(spark, folder, "labels"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: counts and digest of plain identifiers, places of all."""
    found = read(spark, folder, "documents").select("doc_id", personal_spans(F.col("text")).alias("found"))
    plain = F.filter("found", lambda s: ~s["disguised"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    return found.select(
        "doc_id",
        *(F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in KINDS),
        F.sha2(listed(plain).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )


def greedy_piece_counts(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Number of greedy word pieces in each document."""
    model = read_model(_model_path(tokenizer_folder))
    return read(spark, folder, "documents").select("doc_id", count_pieces(F.col("text"), model).alias("n_pieces"))


def repeated_phrases(documents: DataFrame) -> DataFrame:
    """Periodic runs of each document: their number, the longest, and digests of all and of the collapsed text."""
    found = documents.select("doc_id", collapse_runs(F.col("text")).alias("r")).select("doc_id", "r.*")
    runs = F.arrays_zip("starts", "lengths", "periods")
    # The longest comes first, then the least start, then the least period.
    longest = F.array_min(F.transform(runs, lambda r: F.struct((-r["lengths"]).alias("back"), r["starts"].alias("start"), r["periods"].alias("period"))))
    listed = F.array_join(F.transform(runs, lambda r: F.concat(F.concat_ws(",", *(r[c].cast("string") for c in ("starts", "lengths", "periods"))), F.lit("\n"))), "")
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("starts").cast("long").alias("n_runs"),
        F.col("longest.start").alias("start"),
        (-F.col("longest.back")).alias("length"),
        F.col("longest.period").alias("period"),
        F.expr("-1000 * longest.back DIV longest.period").alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host and path of each page's URL, the rule that decides on it and the verdict."""
    rules = spark.createDataFrame(list(URL_RULES), "host string, path string, verdict string")
    return judge_urls(read(spark, folder, "pages").select("page_id", "url"), rules).drop("url")
