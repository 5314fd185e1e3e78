"""A quality score whose cutoffs are fixed by risk control on labelled texts.

The score tells how far a text's worst measure lies beyond what is usual.  Texts
above a cutoff are rejected.  Cutoffs come from labelled good texts, for each
stratum on its own: the strictest one is taken for which an exact binomial test
excludes that more than the allowed share of good texts is rejected.  Tighter
cutoffs reject more, so walking from lenient to strict up to the first failed
test needs no correction; the error level is divided by the number of such
walks, one per stratum.  One score for all measures needs far fewer labels than
a cutoff for each: about 440 good texts a stratum if there are four.
"""

from __future__ import annotations

from math import log, log1p

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stressline.llm.common import BLANKS, bound, kept, small, split_words

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# At most this share of a stratum's good texts may be rejected, but for one
# chance in twenty that any stratum's bound fails.
FALSE_REJECTIONS = 0.01
ERROR_LEVEL = 0.05
STEPS = 200

# Shares, the larger the worse, each divided by the most that plain prose usually
# has.  These units come from no labels, as the test of the cutoffs requires.
MEASURES = {
    "symbols": "n_symbols / greatest(word_chars, 1) / 0.1D",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1) / 0.3D",
    "repeated_words": "n_repeat_words / greatest(n_words, 1) / 0.2D",
    "capitals": "n_capitals / greatest(word_chars, 1) / 0.3D",
}


def repeated_window_words(words: Column) -> Column:
    """Words in three-word windows that a text holds twice or more, first places included."""
    windows = lambda w: F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(w[i], w[i + 1], w[i + 2]))

    def covered(hashes: Column) -> Column:
        by_hash = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        same = lambda other, x: F.coalesce(other["h"] == x["h"], F.lit(False))
        twice = lambda s: F.filter(s, lambda x, k: same(F.get(s, k - 1), x) | same(F.get(s, k + 1), x))
        starts = F.sort_array(F.transform(bound(by_hash, twice), lambda x: x["i"]))
        reach = lambda p: F.aggregate(F.transform(p, lambda at, k: F.least(F.lit(3), F.coalesce(F.get(p, k + 1) - at, F.lit(3)))), F.lit(0), lambda a, b: a + b)
        return bound(starts, reach)

    some = lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0)
    return bound(words, lambda w: F.when(F.size(w) > 3, bound(windows(w), some)).otherwise(0))


def text_counts(text: Column) -> dict[str, Column]:
    """Counts over a whole text, by name; NULL counts as empty."""
    text = F.coalesce(text, F.lit(""))
    words = split_words(text, BLANKS)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")),
        "n_capitals": F.length(F.regexp_replace(text, "[^A-Z]+", "")),
        "n_lines": F.size(lines),
        "n_dup_lines": bound(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))),
        "n_repeat_words": repeated_window_words(words),
    }
    return {name: count.cast("long") for name, count in counts.items()}


def _at_most(k: Column, n: Column, share: float) -> Column:
    """Chance of at most ``k`` hits among ``n`` at the given share."""
    odds = log(share) - log1p(-share)
    start = F.struct((n * log1p(-share)).alias("log"), F.exp(n * log1p(-share)).alias("sum"))

    def add(state: Column, i: Column) -> Column:
        step = state["log"] + F.log((n - i + 1) / i) + odds
        return F.struct(step.alias("log"), (state["sum"] + F.exp(step)).alias("sum"))

    return F.when(k == 0, start["sum"]).otherwise(F.aggregate(F.sequence(F.lit(1).cast("long"), F.greatest(k, F.lit(1))), start, add)["sum"])


def cutoffs(good: DataFrame, false_rejections: float = FALSE_REJECTIONS, error_level: float = ERROR_LEVEL) -> DataFrame:
    """(stratum, cutoff): the strictest safe cutoff of each stratum.

    ``good`` has a row per labelled good text: its ``stratum`` and ``score``.
    Strata without a safe cutoff, as with few labels, have no row.
    """
    level = error_level / max(good.select("stratum").distinct().count(), 1)
    steps = good.groupBy("stratum", F.ceil(F.col("score") * STEPS).cast("int").alias("step")).count()
    # A cutoff at a step rejects what lies on later steps; those are few thousand rows a stratum.
    stratum = Window.partitionBy("stratum")
    later = F.coalesce(F.sum("count").over(stratum.orderBy(F.desc("step")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    tested = steps.withColumn("n", F.sum("count").over(stratum)).withColumn("rejected", later)
    safe = F.when(F.col("rejected") <= F.col("n") * false_rejections, _at_most(F.col("rejected"), F.col("n"), false_rejections) <= level)
    return tested.where(safe).groupBy("stratum").agg((F.min("step") / STEPS).alias("cutoff"))


def judge_quality(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    stratum_column: str = "lang",
    label_column: str = "quality",
) -> DataFrame:
    """Counts, ``base_failed`` and ``kept`` for every row of ``documents``.

    A text fails at once with fewer than 50 words or if more than half of its
    words lie in repeated windows.  The others are kept unless their score lies
    above their stratum's cutoff; NULL is a stratum of its own, and a stratum
    with too few labels has no cutoff.  An id that is labelled twice is good
    only if all its labels say so.  Documents without
    an id or label are judged but teach nothing.  Other columns are ignored.
    """
    text = F.col(text_column)
    counts = documents.select(F.col(id_column).alias("id"), F.col(stratum_column).cast("string").alias("stratum"), *(c.alias(n) for n, c in text_counts(text).items()))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    counts = kept(counts.withColumn("base_failed", failed).withColumn("score", F.greatest(*map(F.expr, MEASURES.values()))))
    good = labels.groupBy(F.col(id_column).alias("good_id")).agg(F.min(label_column).alias("good")).where("good = 1")
    limits = cutoffs(counts.where("NOT base_failed").join(good, F.col("id") == F.col("good_id")).select("stratum", "score"))
    judged = counts.join(small(kept(limits.withColumnRenamed("stratum", "of"))), F.col("stratum").eqNullSafe(F.col("of")), "left")
    rejected = F.coalesce(F.col("score") > F.col("cutoff"), F.lit(False))
    shown = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    return judged.select(F.col("id").alias(id_column), *shown, (~(F.col("base_failed") | rejected)).alias("kept"))
