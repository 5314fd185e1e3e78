"""Changes of wording: between a company's reports, and spreading among companies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stressline.functions.columns import UNICODE_WS
from stressline.operators.text import clean_text, fetch_order, usable_fetches

# Two neighbouring words; it takes up no text, so the second word also begins a pair.
WORD_PAIR = r"(?<!\p{L})(?=(\p{L}++ \p{L}++))"
TAG = "<[^>]*+>"
ENTITY = r"&[\p{L}\p{Nd}#]++;"


def word_counts(documents: DataFrame) -> DataFrame:
    """doc_url, word, n: the words of every document whose latest fetch succeeded.

    Words are counted where the text is read, so only counts are shuffled.  Copies
    of one fetch count together and are divided by their number.
    """
    fetched = documents.select("doc_url", fetch_order().alias("fetch"), "http_status", "html")
    latest = usable_fetches(documents)
    words = fetched.filter("http_status = 200").select("doc_url", "fetch", F.explode(F.split(clean_text(F.col("html")), " ")).alias("word")).filter("word <> ''")
    counts = words.groupBy("doc_url", "fetch", "word").agg(F.count(F.lit(1)).alias("total"))
    return counts.join(latest, ["doc_url", "fetch"]).select("doc_url", "word", F.expr("total DIV copies").alias("n"))


def filing_language_change(eligible: DataFrame, documents: DataFrame) -> DataFrame:
    """cik, pos, form, date, prev_pos, similarity, n_new_words of every eligible report with text.

    The previous report is the company's nearest earlier one of the same form; on
    equal dates the larger ``pos`` is earlier.  ``similarity`` is the cosine of both
    reports' word counts, NULL if either has no words, and ``n_new_words`` the number
    of distinct words that the previous one lacks.  Reports without a previous one
    have neither.
    """
    before = Window.partitionBy("cik", "form").orderBy("date", F.desc("pos"))
    reports = eligible.join(usable_fetches(documents).select("doc_url"), "doc_url", "left_semi")
    reports = reports.withColumns({"prev_pos": F.lag("pos").over(before), "prev_url": F.lag("doc_url").over(before)})

    counts = word_counts(documents)
    lengths = counts.groupBy("doc_url").agg(F.sqrt(F.sum(F.col("n") * F.col("n"))).alias("length"))
    pairs = reports.filter("prev_url IS NOT NULL").select("doc_url", "prev_url").distinct()
    own = pairs.join(counts, "doc_url")
    earlier = counts.select(F.col("doc_url").alias("prev_url"), "word", F.col("n").alias("prev_n"))
    shared = own.join(earlier, ["prev_url", "word"], "left").groupBy("doc_url", "prev_url").agg(
        F.coalesce(F.sum(F.col("n") * F.col("prev_n")), F.lit(0)).alias("product"), F.count_if(F.col("prev_n").isNull()).alias("new")
    )
    prev_lengths = lengths.select(F.col("doc_url").alias("prev_url"), F.col("length").alias("prev_length"))
    joined = reports.join(shared, ["doc_url", "prev_url"], "left").join(lengths, "doc_url", "left").join(prev_lengths, "prev_url", "left")
    return joined.select(
        "cik",
        "pos",
        "form",
        "date",
        "prev_pos",
        (F.col("product") / (F.col("length") * F.col("prev_length"))).alias("similarity"),
        F.when(F.col("prev_pos").isNotNull(), F.coalesce("new", F.lit(0))).cast("bigint").alias("n_new_words"),
    )


def spreading_phrases(eligible: DataFrame, documents: DataFrame, lexicon_terms: DataFrame, n: int = 200) -> DataFrame:
    """phrase, n_new, n_using, known: the ``n`` phrases that most companies have newly taken up.

    A phrase is two neighbouring words, tags and entities aside.  ``n_using`` companies
    have it in their latest report and ``n_new`` of these in no earlier one; companies
    with a single report don't count.  ``known`` tells whether the lexicon has a term in
    it.  Each document becomes its distinct phrases where it is read.
    """
    company = Window.partitionBy("cik")
    reports = eligible.select("cik", "pos", "date", "doc_url").join(usable_fetches(documents), "doc_url")
    newest = F.row_number().over(company.orderBy(F.desc("date"), "pos")) == 1
    reports = reports.select("cik", "doc_url", "fetch", newest.alias("newest"), F.count(F.lit(1)).over(company).alias("reports")).filter("reports > 1").drop("reports")

    text = F.regexp_replace(F.regexp_replace(F.lower("html"), TAG, " "), ENTITY, " ")
    pairs = F.array_distinct(F.regexp_extract_all(F.regexp_replace(text, UNICODE_WS, " "), F.lit(WORD_PAIR), F.lit(1)))
    found = documents.filter("http_status = 200").select("doc_url", fetch_order().alias("fetch"), pairs.alias("phrases"))
    used = found.join(reports, ["doc_url", "fetch"]).select("cik", "newest", F.explode("phrases").alias("phrase"))
    by_company = used.groupBy("cik", "phrase").agg(F.max("newest").alias("using"), F.min("newest").alias("new")).filter("using")
    counts = by_company.groupBy("phrase").agg(F.count_if("new").alias("n_new"), F.count(F.lit(1)).alias("n_using"))
    top = counts.filter("n_new > 0").orderBy(F.desc("n_new"), F.desc("n_using"), "phrase").limit(n)
    top = top.withColumn("terms", lexicon_terms.agg(F.collect_set("term")).scalar())
    return top.select("phrase", "n_new", "n_using", F.exists("terms", lambda t: F.contains(F.concat("phrase", F.lit(" ")), t)).alias("known"))
