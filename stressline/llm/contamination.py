"""Find passages of benchmark items in a corpus.

Every item is cut into windows of consecutive words, and a window counts where
all of its words stand in a document in order.  Windows are compared by the
shingles in them.  As a whole window must be there, one of its shingles is
enough to find candidates: the one that is rarest in the corpus.  Where it
stands tells where the window would begin, and the window's other shingles must
then stand at their own places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stressline.llm.common import bound, kept, lower_ascii, small, split_words

WINDOW = 10
SHINGLE = 5


def _shingles(words: Column, size: int) -> Column:
    """Hash of each run of ``size`` words, by its first word's place."""
    each = lambda w: F.transform(F.sequence(F.lit(0), F.size(w) - size), lambda i: F.xxhash64(*(w[i + k] for k in range(size))))
    return bound(words, lambda w: F.when(F.size(w) >= size, each(w)))


def item_windows(benchmark: DataFrame, id_column: str, text_column: str, window: int) -> DataFrame:
    """(item, window, words): the distinct windows of each item; a shorter item is one window."""
    words = split_words(lower_ascii(F.col(text_column)))
    starts = lambda w: F.sequence(F.lit(1), F.greatest(F.size(w) - window + 1, F.lit(1)))
    runs = bound(words, lambda w: F.when(F.size(w) > 0, F.transform(starts(w), lambda i: F.slice(w, i, window))))
    return (
        benchmark.select(F.col(id_column).cast("string").alias("item"), F.explode(runs).alias("words"))
        .withColumn("window", F.xxhash64(F.array_join("words", " ")))
        .distinct()
    )


def window_places(documents: DataFrame, windows: DataFrame, shingle: int, id_column: str, text_column: str) -> DataFrame:
    """(id, start, window, size): every place where a window's words stand in a document."""
    distinct = windows.select("window", "words").dropDuplicates(["window"]).withColumn("size", F.size("words"))
    sizes = [r[0] for r in distinct.select(F.least("size", F.lit(shingle))).distinct().collect()]  # at most ``shingle`` numbers
    words = documents.select(F.col(id_column).alias("id"), split_words(lower_ascii(F.col(text_column))).alias("text_words"))
    parts, places = [], []
    for n in sorted(sizes):
        of_size = distinct.where(F.least("size", F.lit(shingle)) == n)
        parts.append(of_size.select("window", "size", F.posexplode(_shingles(F.col("words"), n)).alias("offset", "hash")).withColumn("n", F.lit(n)))
        wanted = small(kept(parts[-1].select("hash").distinct()))
        places.append(words.select("id", F.posexplode(_shingles(F.col("text_words"), n)).alias("at", "hash")).join(wanted, "hash").withColumn("n", F.lit(n)))
    if not parts:
        return documents.sparkSession.createDataFrame([], "id long, start int, window long, size int")
    shingles, found = parts[0], places[0]
    for more, where in zip(parts[1:], places[1:]):
        shingles, found = shingles.unionAll(more), found.unionAll(where)
    shingles, found = kept(shingles), kept(found.distinct())

    counts = found.groupBy("n", "hash").agg(F.count("*").alias("count"))
    rarest = (
        shingles.join(counts, ["n", "hash"], "left")
        .groupBy("window", "size")
        .agg(F.count("*").alias("parts"), F.count("count").alias("present"), F.min(F.struct("count", "offset", "n", "hash")).alias("rare"))
        .where("present = parts")
        .select("window", "size", "parts", "rare.offset", "rare.n", "rare.hash")
    )
    begun = found.join(rarest, ["n", "hash"]).where(F.col("at") >= F.col("offset")).select("id", (F.col("at") - F.col("offset")).alias("start"), "window", "size", "parts")
    expected = begun.join(shingles.select("window", "n", "hash", "offset"), "window").withColumn("at", F.col("start") + F.col("offset"))
    there = found.select(F.col("id").alias("there_id"), "at", "n", "hash")
    whole = expected.join(there, (expected["at"] == there["at"]) & (expected["n"] == there["n"]) & (expected["hash"] == there["hash"]) & expected["id"].eqNullSafe(there["there_id"]))
    return whole.groupBy("id", "start", "window", "size", "parts").count().where("count = parts").select("id", "start", "window", "size")


def contaminated_words(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    shingle: int = SHINGLE,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """(id, n_words, n_hit, items) for every row of ``documents``.

    ``n_hit`` counts the words inside any window of an item and ``items`` holds
    the ids of those items as sorted strings.  Texts that are NULL or empty have
    no words, and items without words no windows.  An item without an id marks
    words but is not named.  Rows that repeat a document's id share their hits,
    and repeated items count once.  Other columns are ignored.
    """
    windows = kept(item_windows(benchmark, item_id_column, item_text_column, window))
    places = kept(window_places(documents, windows, shingle, id_column, text_column))
    # Words inside the union of the windows: each adds what reaches past all windows before it.
    hits = places.groupBy("id", "start").agg(F.max(F.col("start") + F.col("size")).alias("end"))
    before = F.expr("coalesce(max(end) OVER (PARTITION BY id ORDER BY start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)")
    hits = hits.withColumn("before", before).groupBy("id").agg(F.sum(F.greatest(F.lit(0), F.col("end") - F.greatest("start", "before"))).alias("n_hit"))
    named = places.select("id", "window").distinct().join(windows.select("window", "item"), "window").groupBy("id").agg(F.sort_array(F.collect_set("item")).alias("items"))
    found = hits.join(named, hits["id"].eqNullSafe(named["id"])).select(hits["id"].alias("hit_id"), "n_hit", "items")
    texts = documents.select(F.col(id_column).alias("id"), F.size(split_words(F.col(text_column))).cast("long").alias("n_words"))
    return texts.join(found, F.col("id").eqNullSafe(F.col("hit_id")), "left").select(
        F.col("id").alias(id_column),
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )
