"""Words of a text and small helpers that several corpus operators share."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stressline.session import prepare

# What stands between words: every ASCII character but letters and digits.
WORD_BREAK = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Blanks that separate written words, punctuation included.
BLANKS = r"[\x20\x09-\x0D]+"

# Tables of at most this many rows of a few numbers each are broadcast.
SMALL_ROWS = 200_000


def split_words(text: Column, breaks: str = WORD_BREAK) -> Column:
    """The words between ``breaks``; a NULL text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), breaks), "")


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def bound(value: Column, body) -> Column:
    """``body(value)`` with ``value`` worked out once per row.

    Inside the lambda of a higher-order function a plain reference to a
    computed array would be worked out again for every element.
    """
    return F.transform(F.array(value), body)[0]


def kept(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, its lineage cut."""
    prepare(df.sparkSession)
    return df.checkpoint()


def small(df: DataFrame, limit: int = SMALL_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast if it has at most ``limit`` rows.

    For narrow tables that are stored or cheap to count; larger ones stay
    unmarked, so that their join shuffles.
    """
    return F.broadcast(df) if df.limit(limit + 1).count() <= limit else df


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return prepare(spark).read.parquet(f"{folder.rstrip('/')}/{table}.parquet")
