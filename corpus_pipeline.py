"""Turn a table of documents into training sequences, stage by stage.

Toxic texts go, then line runs that stand earlier, near copies and texts that
hold benchmark passages; what is left is encoded.  Each stage is written as
Parquet in the session's shared folder and read again by the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stressline.llm.common import read, split_words
from stressline.llm.contamination import WINDOW, contaminated_words
from stressline.llm.jobs import PIECE_MODEL
from stressline.llm.line_runs import without_repeated_runs
from stressline.llm.sentence_pieces import decode_ids, encode_text, read_model
from stressline.llm.severity import fit_severity, severity
from stressline.llm.simhash import near_duplicates
from stressline.session import new_run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is more likely clean than toxic; those without text are clean."""
    model = fit_severity(docs, read(spark, sf_dir, "labels"))
    return docs.where(~severity(F.col("text"), model)["toxic"])


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document, without runs of 50 words or more that stand earlier.

    A document that is one such run stays with an empty text.
    """
    return without_repeated_runs(docs, removed_column=None).withColumn("n_chars", F.length("text").cast("long"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the least id of each group of near copies.

    Texts without words are near copies of each other.
    """
    later = near_duplicates(docs).where("doc_id > component_id").select("doc_id")
    return _without(docs, later)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no ten-word passage of a benchmark item.

    Items of fewer words say nothing about a document and don't count.
    """
    items = read(spark, sf_dir, "benchmark").where(F.size(split_words(F.col("text"))) >= WINDOW)
    return _without(docs, contaminated_words(docs, items).where("n_hit > 0").select("doc_id"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of each document with an end id, and whether they decode to its text.

    Documents whose text is NULL or empty, or was emptied before, give no sequence.
    """
    model = read_model(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))
    ids = docs.where("text <> ''").select("doc_id", "text", encode_text(F.col("text"), model).alias("ids"))
    return ids.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), (decode_ids(F.col("ids"), model) == F.col("text")).alias("exact"))


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` whose doc_id isn't in ``dropped``, whatever other columns there are."""
    return docs.join(dropped, "doc_id", "left_anti").select(*(F.col(f"`{c}`") for c in docs.columns))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("piece encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``sf_dir``."""
    folder = new_run_folder(spark, "corpus")
    docs = read(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
