"""Near-duplicate texts by fingerprints that differ in few bits.

Each text gets a 64-bit fingerprint of its word shingles.  To find fingerprints
at most three bits apart, the 64 bits are cut into segments of 23, 23 and 18.
The Golay code has 4096 codewords such that each 23-bit word is within three
bits of exactly one.  Two words that differ in one bit at most share a key if
one is filed under its own codeword and the other looks under the codewords of
all words one bit away, of which there are one or six.  Of three wrong bits, at
least two of the three segments get one each at most, so looking by pairs of
segments misses nothing.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stressline.llm.common import kept
from stressline.llm.components import components

SEED = 42
MAX_BITS = 3
SHINGLE = 3

# Shingles counted at once, and fingerprints compared at once.
BLOCK = 1 << 14
# A key under which more fingerprints are filed is compared in blocks by groups of tasks.
CROWDED = 64
GROUP = 4096


def fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """Majority of each bit over the XXH64 hashes of all word shingles, as a signed number.

    A-Z count as a-z; words are what stands between ASCII blanks.
    """
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    runs = zip(*(words[k:] for k in range(size)))
    n = len(words) - size + 1
    ones = np.zeros(64, np.int64)
    for _ in range(0, n, BLOCK):
        hashes = b"".join([xxhash.xxh64_digest(b" ".join(r), SEED) for r in islice(runs, BLOCK)])
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n).view(">i8")[0])


def fingerprints(text: Column, shingle: int = SHINGLE) -> Column:
    """Fingerprint of each text; a text without words, or NULL, has fingerprint zero."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t or b"", shingle) for t in texts], dtype="int64")

    return of(text.cast("binary"))


@lru_cache(maxsize=1)
def _remainders() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Remainders of the lower 12 and the upper 11 bits of a word, and the wrong bits by remainder.

    The remainder of a word is that of its two parts together, and it tells which
    three bits at most differ from the codeword.
    """
    generator, width = 0b101011100011, 23

    def remainder(word: np.ndarray) -> np.ndarray:
        for bit in range(width - 1, 10, -1):
            word = word ^ np.where(word >> bit & 1, generator << (bit - 11), 0)
        return word

    errors = [0]
    for _ in range(3):
        errors += [e | 1 << b for e in errors for b in range(width) if not e >> b & 1]
        errors = list(dict.fromkeys(errors))
    patterns = np.array(errors, np.int64)
    wrong = np.zeros(1 << 11, np.int64)
    wrong[remainder(patterns)] = patterns
    return remainder(np.arange(1 << 12)), remainder(np.arange(1 << 11) << 12), wrong


def _codewords(words: np.ndarray) -> np.ndarray:
    """For each 23-bit word, the number of the codeword within three bits of it."""
    lower, upper, wrong = _remainders()
    return (words ^ wrong[lower[words & 0xFFF] ^ upper[words >> 12]]) >> 11


def _near(words: np.ndarray, width: int) -> np.ndarray:
    """Codeword numbers of each word and of all words one bit away, one row per word."""
    return _codewords(words[:, None] ^ np.array([0, *(1 << b for b in range(width))]))


def _segments(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    bits = values.view(np.uint64)
    return tuple((bits >> np.uint64(at) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in ((0, 23), (23, 23), (46, 18)))


def _key(pair: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return pair << 24 | left << 12 | right


def filed_keys(values: pd.Series) -> pd.Series:
    """The three keys, one per pair of segments, under which a fingerprint is filed."""
    a, b, c = (_codewords(s) for s in _segments(values.to_numpy(np.int64)))
    return pd.Series(list(np.stack([_key(0, a, b), _key(1, a, c), _key(2, b, c)], axis=1)))


def sought_keys(values: pd.Series) -> pd.Series:
    """All keys under which a fingerprint at most three bits away may be filed.

    The first pair of segments allows one wrong bit in each.  If one of them has
    two or more, the other and the last share one at most, so their pairs need
    looking at with a wrong bit in one of the two only.
    """
    a, b, c = (_near(s, width) for s, width in zip(_segments(values.to_numpy(np.int64)), (23, 23, 18)))
    first = _key(0, a[:, :, None], b[:, None, :]).reshape(len(a), -1)
    others = [k for pair, left in ((1, a), (2, b)) for k in (_key(pair, left, c[:, :1]), _key(pair, left[:, :1], c))]
    return pd.Series([np.unique(row) for row in np.concatenate([first, *others], axis=1)])


def spanning_links(values: np.ndarray, bits: int = MAX_BITS) -> list[tuple[int, int]]:
    """Links that join the same fingerprints as all links within ``bits`` would."""
    rest = np.unique(values)
    links = []
    while len(rest):
        root, front, rest = int(rest[0]), [rest[0]], rest[1:]
        while front and len(rest):
            # Of a signed number, the bits of its absolute value would be counted.
            close = np.bitwise_count((rest ^ front.pop()).view(np.uint64)) <= bits
            if close.any():
                front += list(rest[close])
                links += [(root, int(v)) for v in rest[close]]
                rest = rest[~close]
    return links


def close_links(prints: DataFrame, bits: int = MAX_BITS) -> DataFrame:
    """(a, b): links that join all distinct fingerprints at most ``bits`` apart.

    ``prints`` has one column ``fingerprint`` without repeats.  Pairs are
    emitted one by one only below keys with few fingerprints; crowded keys give
    a spanning set of links, from blocks that are compared in tasks of their own.
    """
    if not 0 <= bits <= MAX_BITS:
        raise ValueError(f"keys of this kind find differences of 0 to {MAX_BITS} bits")
    filed = F.pandas_udf(filed_keys, "array<long>")
    sought = F.pandas_udf(sought_keys, "array<long>")
    store = prints.select(F.col("fingerprint").alias("a"), F.explode(filed("fingerprint")).alias("key"))
    probes = kept(prints.select(F.col("fingerprint").alias("b"), F.explode(sought("fingerprint")).alias("key")))
    counts = store.groupBy("key").count()
    store = kept(store.join(counts, "key"))
    few = (
        store.where(F.col("count") <= CROWDED)
        .join(probes, "key")
        .where(F.expr(f"a <> b AND bit_count(a ^ b) <= {bits}"))
        .select("a", "b")
    )
    crowds = store.where(F.col("count") > CROWDED).select("key").distinct().join(probes, "key")
    sizes = crowds.groupBy("key").agg(F.ceil(F.count("*") / GROUP).cast("int").alias("blocks"))
    dealt = (
        crowds.join(sizes, "key")
        .withColumn("own", F.pmod(F.xxhash64("b"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "b")
    )

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(spanning_links(group["b"].to_numpy(np.int64), bits), columns=["a", "b"], dtype="int64")

    many = dealt.groupBy("key", "i", "j").applyInPandas(compare, "a long, b long")
    return few.unionAll(many)


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = SHINGLE, bits: int = MAX_BITS) -> DataFrame:
    """(id, fingerprint, component_id) for every row of ``documents``.

    Texts are linked if their fingerprints differ in at most ``bits`` bits;
    ``component_id`` is the least id that links reach, the row's own included.
    Texts without words, NULL and empty ones share the fingerprint zero.  Rows
    that repeat an id keep a row each.  A NULL id names no component: it is
    NULL only where no linked row has an id.  Other columns are ignored.
    """
    rows = kept(documents.select(F.col(id_column).alias("id"), fingerprints(F.col(text_column), shingle).alias("fingerprint")))
    prints = rows.groupBy("fingerprint").agg(F.min("id").alias("least"))
    roots = components(close_links(prints.select("fingerprint"), bits))
    named = prints.join(roots, F.col("node") == F.col("fingerprint"), "left").select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    least = named.groupBy("root").agg(F.min("least").alias("component_id"))
    names = named.join(least, "root").select(F.col("fingerprint").alias("print"), "component_id")
    return rows.join(names, F.col("fingerprint") == F.col("print")).select(F.col("id").alias(id_column), "fingerprint", "component_id")
