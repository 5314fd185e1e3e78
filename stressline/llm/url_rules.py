"""Allow or block pages by rules on their host and path.

A rule names a host, with all its subdomains, and how the path begins.  Each URL
is expanded into the expressions that a rule for it could have: the ends of its
host, joined with the beginnings of its path.  Only as many labels and characters
as some rule has are tried, so a URL gives few expressions however long it is.
They meet the rules on the first digits of a digest; the whole digest confirms
the match, and the longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stressline.llm.common import lower_ascii, small

# Hexadecimal digits of the digest on which expressions and rules are joined.
KEY_DIGITS = 8
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """What follows the first '://', up to the path, query or fragment; else empty."""
    return lower_ascii(F.regexp_extract(F.coalesce(url, F.lit("")), ADDRESS, 1))


def path_of(url: Column) -> Column:
    """The path with its first slash, without query and fragment; may be empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), ADDRESS, 2)


def _digest(expression: Column) -> Column:
    return F.sha2(expression.cast("binary"), 256)


def _expressions(labels: list[int], beginnings: list[int]) -> Column:
    """Ends of ``host`` joined with beginnings of ``path``, of the given sizes."""
    numbers = lambda sizes: F.array(*map(F.lit, sizes)).cast("array<int>")
    parts = F.split("host", r"\.")
    hosts = F.transform(F.filter(numbers(labels), lambda n: n <= F.size(parts)), lambda n: F.array_join(F.slice(parts, -n, n), "."))
    paths = F.transform(F.filter(numbers(beginnings), lambda n: n <= F.length("path")), lambda n: F.substring(F.col("path"), F.lit(1), n))
    return F.flatten(F.transform(hosts, lambda host: F.transform(paths, lambda path: F.concat(host, path))))


def judge_urls(pages: DataFrame, rules: DataFrame, url_column: str = "url", otherwise: str = "allow") -> DataFrame:
    """``pages`` with host, path, rule and verdict of each row's URL.

    ``rules`` has the columns host, path and verdict.  A rule fits its host and
    all subdomains, if the URL's path begins with the rule's; an empty path fits
    any.  Of several the longest decides, and of equal ones that with the last
    verdict in alphabetical order, so that 'block' beats 'allow'.  ``rule`` is
    the rule's host and path, NULL where none fits; such a URL gets the verdict
    ``otherwise``.  A NULL URL, or one without '://', has an empty host and path
    and fits no rule.  Every row stays; columns of ``pages`` that bear one of the
    four new names are replaced.  Rules without a host or verdict are left out.
    """
    known = rules.select(lower_ascii(F.col("host")).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict")
    known = known.where("host <> '' AND verdict IS NOT NULL").groupBy("host", "path").agg(F.max("verdict").alias("found_verdict"))
    known = known.select(F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("beginning"), F.concat("host", "path").alias("found_rule"), "found_verdict")
    known = known.withColumn("found_digest", _digest(F.col("found_rule"))).withColumn("key", F.left("found_digest", F.lit(KEY_DIGITS)))
    sizes = known.agg(F.sort_array(F.collect_set("labels")).alias("labels"), F.sort_array(F.collect_set("beginning")).alias("beginnings")).first()

    added = ("host", "path", "rule", "verdict")
    pages = pages.withColumns({"host": host_of(F.col(url_column)), "path": path_of(F.col(url_column))})
    tried = pages.where("host <> ''").select("host", "path", F.explode(_expressions(sizes["labels"], sizes["beginnings"])).alias("expression"))
    tried = tried.withColumn("digest", _digest(F.col("expression"))).withColumn("key", F.left("digest", F.lit(KEY_DIGITS)))
    fitting = tried.join(small(known.drop("labels", "beginning")), "key").where("digest = found_digest")
    order = F.struct(F.length("found_rule"), "found_verdict", "found_rule")
    decided = fitting.groupBy(F.col("host").alias("of_host"), F.col("path").alias("of_path")).agg(F.max(order).alias("best"))
    judged = pages.select(F.struct("*").alias("page")).join(decided, (F.col("page.host") == F.col("of_host")) & (F.col("page.path") == F.col("of_path")), "left")
    own = [F.col("page")[c].alias(c) for c in pages.columns if c not in added]
    return judged.select(
        *own,
        F.col("page.host").alias("host"),
        F.col("page.path").alias("path"),
        F.col("best.found_rule").alias("rule"),
        F.coalesce("best.found_verdict", F.lit(otherwise)).alias("verdict"),
    )
