"""Delete runs of lines that stand earlier in the corpus.

Lines become numbers, and a suffix array over the documents' number sequences
is sorted by prefix doubling: suffixes ranked by their first 2^k lines are
ranked by twice as many from pairs of ranks.  Suffixes that share their first
lines form an interval of the array; its earliest member is kept and the same
run is deleted everywhere else.

A run matters from ``min_words`` words on, and it is a union of shortest runs of
that many words, so the array is sorted no deeper than these reach.  That
bounds the rounds by the logarithm of ``min_words``, however long the copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from stressline.llm.common import kept

MIN_WORDS = 50


# Lines that are sent back to Spark together, unless one text has more.
LINES_AT_ONCE = 1 << 15


def _line_table(min_words: int):
    """Function that turns batches of (id, text) into a row per line that has words."""

    def of_text(text: bytes) -> list[np.ndarray] | None:
        found = [line for line in text.split(b"\n") if line and not line.isspace()]
        if not found:
            return None
        n = len(found)
        words = np.array([len(line.split()) for line in found], np.int64)
        upto = np.concatenate([[0], np.cumsum(words)])
        # Lines of the shortest run of enough words that begins, and that ends, at each line.
        ahead = np.searchsorted(upto, upto[:-1] + min_words) - np.arange(n)
        back = np.arange(1, n + 1) - np.searchsorted(upto, upto[1:] - min_words, "right") + 1
        hashes = np.frombuffer(b"".join([xxhash.xxh3_128_digest(line) for line in found]), np.int64).reshape(-1, 2)
        whole = np.full(n, np.array(xxhash.xxh64_intdigest(text), np.uint64).view(np.int64))
        short = [np.arange(n), words, np.where(ahead + np.arange(n) <= n, ahead, 0), np.where(upto[1:] >= min_words, back, 0)]
        return [whole, *(c.astype(np.int32) for c in short), hashes[:, 0], hashes[:, 1]]

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, parts, total = [], [], 0
            for at in range(batch.num_rows):
                part = of_text(batch.column(1)[at].as_py() or b"")
                if part:
                    places.append(np.full(len(part[0]), at))
                    parts.append(part)
                    total += len(part[0])
                if parts and (total >= LINES_AT_ONCE or at == batch.num_rows - 1):
                    columns = [pa.array(np.concatenate(c)) for c in zip(*parts)]
                    ids = batch.column(0).take(pa.array(np.concatenate(places)))
                    yield pa.RecordBatch.from_arrays([ids, *columns], names=["id", "print", "at", "words", "ahead", "back", "high", "low"])
                    places, parts, total = [], [], 0

    return lines


def _numbered(keys: DataFrame, name: str) -> DataFrame:
    """Distinct ``keys`` with numbers that rise in their order."""
    return kept(keys.orderBy(*keys.columns).withColumn(name, F.monotonically_increasing_id()))


def repeated_runs(documents: DataFrame, min_words: int = MIN_WORDS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, print, start, size): shortest runs of ``min_words`` words that stand earlier too.

    ``print`` is the text's hash; ``start`` counts lines that have words.  Earlier
    is what has a smaller id, or a smaller place in the same document.
    """
    of_document = ["id", "print"]
    integer = lambda *names: [StructField(n, IntegerType()) for n in names]
    long = lambda *names: [StructField(n, LongType()) for n in names]
    schema = StructType([StructField("id", documents.schema[id_column].dataType), *long("print"), *integer("at", "words", "ahead", "back"), *long("high", "low")])
    lines = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary")).mapInArrow(_line_table(min_words), schema)
    lines = kept(lines)

    # Only neighbouring lines that all occur again can make a run.
    again = _numbered(lines.groupBy("high", "low").count().where("count > 1").select("high", "low"), "rank")
    by_place = Window.partitionBy(*of_document).orderBy("at")
    block = Window.partitionBy(*of_document, "block")
    suffixes = (
        lines.join(again, ["high", "low"])
        .dropDuplicates([*of_document, "at"])
        .withColumn("block", F.col("at") - F.row_number().over(by_place))
        .withColumn("first", F.min("at").over(block))
        .withColumn("last", F.max("at").over(block))
        .withColumn("total", F.sum("words").over(block))
        .where(F.col("total") >= min_words)
        .select(*of_document, "at", "ahead", "back", "first", "last", F.array("rank").alias("ranks"))
    )
    suffixes = kept(suffixes)
    forward = suffixes.where("ahead > 0 AND at + ahead - 1 <= last").select(*of_document, F.col("at").alias("start"), F.col("ahead").alias("size"))
    backward = suffixes.where("back > 0 AND at - back + 1 >= first").select(*of_document, (F.col("at") - F.col("back") + 1).alias("start"), F.col("back").alias("size"))
    runs = kept(forward.unionAll(backward).distinct().withColumn("level", F.floor(F.log2("size")).cast("int")))
    deepest = runs.agg(F.max("level")).first()[0] or 0

    for level in range(deepest):
        step = 1 << level
        next_row = F.lead(F.struct("at", F.element_at("ranks", -1).alias("rank")), step).over(by_place)
        pairs = (
            suffixes.withColumn("next", next_row)
            .withColumn("left", F.element_at("ranks", -1))
            .withColumn("right", F.when(F.col("next.at") == F.col("at") + step, F.col("next.rank")).otherwise(-1))
            .drop("next")
        )
        order = _numbered(pairs.select("left", "right").distinct(), "rank")
        suffixes = kept(pairs.join(order, ["left", "right"]).withColumn("ranks", F.concat("ranks", F.array("rank"))).drop("left", "right", "rank"))

    # Two ranks of half a run or more name its interval: from its first line on and up to its last.
    ranks = suffixes.select(F.col("id").alias("of_id"), F.col("print").alias("of_print"), "at", "ranks")
    for side, place in (("left", "start"), ("right", "start + size - shiftleft(1, level)")):
        runs = runs.withColumn("place", F.expr(place)).join(ranks, F.col("id").eqNullSafe(F.col("of_id")) & (F.col("print") == F.col("of_print")) & (F.col("place") == F.col("at")))
        runs = runs.withColumn(side, F.col("ranks")[F.col("level")]).drop("of_id", "of_print", "at", "ranks", "place")
    runs = kept(runs)
    # Only the earliest of each interval are gathered, so however many copies a run has, they
    # never meet in one task: what is not the earliest of its interval is a copy.
    earliest = runs.groupBy("size", "left", "right").agg(F.min(F.struct(*of_document, "start")).alias("first"))
    firsts = earliest.select(F.col("first.id").alias("of_id"), F.col("first.print").alias("of_print"), F.col("first.start").alias("of_start"), F.col("size").alias("of_size"))
    own = F.col("id").eqNullSafe(F.col("of_id")) & (F.col("print") == F.col("of_print")) & (F.col("start") == F.col("of_start")) & (F.col("size") == F.col("of_size"))
    return runs.join(firsts, own, "left_anti").select(*of_document, "start", "size")


def without_repeated_runs(
    documents: DataFrame,
    min_words: int = MIN_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
    removed_column: str | None = "n_removed_lines",
) -> DataFrame:
    """``documents`` with later copies of repeated line runs cut from their texts.

    A line goes if it lies in a run of lines of ``min_words`` words or more that
    also stands earlier: in a document with a smaller id, or further up in the
    same one.  Lines without words stay and don't part a run.  Every row and
    column stays, the text changed only where lines go; a text that is one copy
    ends up empty.  ``removed_column`` adds the number of deleted lines.  NULL
    and empty texts stay as they are, a NULL id comes before all others, and
    equal rows are one document, so neither is a copy of the other.
    """
    runs = repeated_runs(documents, min_words, id_column, text_column)
    cuts = runs.groupBy("id", "print").agg(F.collect_set(F.struct("start", "size")).alias("runs"))
    cuts = cuts.select(F.col("id").alias("cut_id"), F.col("print").alias("cut_print"), F.col("runs.start").alias("starts"), F.col("runs.size").alias("sizes"))

    @F.pandas_udf("long")
    def text_print(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([xxhash.xxh64_intdigest(t or b"") for t in texts], np.uint64).view(np.int64))

    @F.pandas_udf("text string, removed int")
    def cut(texts: pd.Series, starts: pd.Series, sizes: pd.Series) -> pd.DataFrame:
        out = []
        for text, begins, lengths in zip(texts, starts, sizes):
            if text is None:
                out.append((None, 0))
                continue
            lines = text.split("\n")
            place = [i for i, line in enumerate(lines) if line.strip(" \t\n\v\f\r")]
            gone = {place[k] for start, size in zip(begins, lengths) for k in range(start, start + size)}
            out.append(("\n".join([line for i, line in enumerate(lines) if i not in gone]), len(gone)))
        return pd.DataFrame(out, columns=["text", "removed"])

    rows = documents.select(F.struct("*").alias("row"), text_print(F.col(text_column).cast("binary")).alias("print"))
    own = rows["row"][id_column].eqNullSafe(F.col("cut_id")) & (F.col("print") == F.col("cut_print"))
    joined = rows.join(cuts, own, "left").withColumn("cut", cut(F.when(F.col("starts").isNotNull(), rows["row"][text_column]), "starts", "sizes"))
    text = F.when(F.col("starts").isNotNull(), F.col("cut.text")).otherwise(F.col("row")[text_column])
    columns = [text.alias(c) if c == text_column else F.col("row")[c].alias(c) for c in documents.columns if c != removed_column]
    return joined.select(*columns, *([F.coalesce("cut.removed", F.lit(0)).alias(removed_column)] if removed_column else []))
