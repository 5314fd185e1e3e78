"""Mine hard negatives: rows of another label that score almost as well as a positive.

Every task keeps its vectors in one list per dimension, sorted by that component.
An anchor reads all lists at once, from the top where its own component is
positive and from the bottom where it is negative, and scores each row it meets
with its whole vector.  A row not met yet can't score above the anchor's product
with the components last read.  Once that threshold lies strictly below the
worst score that still counts, in each window of scores asked for, the rest of
the lists can't matter.  The best rows of all tasks then meet per window.

Anchors are taken in groups of bounded size, each searched against all rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stressline.llm.common import kept

SCALE = 256
POSITIVES = 5
NEGATIVES = 5
# Bounds on a negative's score, in percent of its positive's.
WITHIN = (80, 100)

# Rows that one set of sorted lists holds, and anchors searched for at once.
BLOCK_ROWS = 1 << 15
ANCHORS_AT_ONCE = 20_000
# Places of each list read before the threshold is first looked at; doubles from there.
FIRST_READ = 32
LOWEST, HIGHEST = -(2**63), 2**63 - 1


def as_matrix(vectors: pd.Series | list, width: int) -> np.ndarray:
    """One row of integers per vector; shorter vectors are filled up with zeros."""
    rows = np.zeros((len(vectors), width), np.int64)
    for i, vector in enumerate(vectors):
        rows[i, : len(vector)] = vector
    return rows


class SortedLists:
    """Rows with one list per dimension, sorted by the component."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, peak: int):
        # Doubles multiply much faster and are exact up to 2^53.
        exact = peak * int(np.abs(vectors).max(initial=0)) * max(vectors.shape[1], 1) < 2**53
        self.ids, self.vectors = ids, vectors.astype(np.float64 if exact else np.int64)
        self.order = np.argsort(vectors, axis=0, kind="stable").astype(np.int32)

    def best(self, anchor: np.ndarray, allowed: np.ndarray, windows: np.ndarray, k: int) -> list[np.ndarray]:
        """For each window (least, most), the places of its ``k`` best allowed rows.

        Higher scores come first, then smaller ids.  Returned with the scores as
        the last entry of the list.
        """
        size = len(self.ids)
        anchor = anchor.astype(self.vectors.dtype)
        up, down = np.flatnonzero(anchor > 0), np.flatnonzero(anchor < 0)
        unseen = allowed.copy()
        scores = np.zeros(size, np.int64)
        seen = np.empty(0, np.int64)
        done, step = 0, FIRST_READ
        while done < size:
            upto = min(size, done + step)
            met = np.zeros(size, bool)
            met[self.order[size - upto : size - done][:, up]] = True
            met[self.order[done:upto][:, down]] = True
            if not done and not len(up) and not len(down):
                met[:], upto = True, size
            new = np.flatnonzero(met & unseen)
            unseen[new] = False
            scores[new] = self.vectors[new] @ anchor
            seen = np.concatenate([seen, new])
            done, step = upto, 2 * step
            if done == size:
                break
            last = self.vectors[self.order[size - done, up], up] @ anchor[up] + self.vectors[self.order[done - 1, down], down] @ anchor[down]
            if all(self._settled(scores[seen], least, most, k, last) for least, most in windows):
                break
        found = []
        for least, most in windows:
            inside = seen[(scores[seen] >= least) & (scores[seen] <= most)]
            found.append(inside[np.lexsort((self.ids[inside], -scores[inside]))[:k]])
        return [*found, scores]

    @staticmethod
    def _settled(scores: np.ndarray, least: int, most: int, k: int, threshold: float) -> bool:
        """Whether no row that scores ``threshold`` or less can enter the window's best."""
        if threshold < least:
            return True
        inside = scores[(scores >= least) & (scores <= most)]
        return len(inside) >= k and threshold < np.partition(inside, -k)[-k]


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Batches put together to blocks that are worth sorting."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= BLOCK_ROWS:
            yield pd.concat(held, ignore_index=True)
            held = []
    if held:
        yield pd.concat(held, ignore_index=True)


def _search(rows: DataFrame, anchors: pd.DataFrame, same_label: bool, k: int) -> DataFrame:
    """The ``k`` best rows of each task for every window of every anchor.

    ``anchors`` has id, label, codes and two lists, least and most; ``number`` in
    the result counts an anchor's windows.
    """
    width = int(anchors["codes"].map(len).max())
    wanted = as_matrix(anchors["codes"], width)
    windows = [np.stack([least, most], axis=1) for least, most in zip(anchors["least"], anchors["most"])]
    ids, labels = anchors["id"].to_numpy(np.int64), anchors["label"].to_numpy()
    peak = int(np.abs(wanted).max(initial=0))

    def of_block(block: pd.DataFrame) -> Iterator[tuple]:
        # Components that only the rows have meet none of the anchors'.
        vectors = as_matrix(block["codes"].map(lambda v: v[:width]), width)
        block_ids, block_labels = block["id"].to_numpy(np.int64), block["label"].to_numpy()
        parts = [(label, np.flatnonzero(block_labels == label)) for label in np.unique(block_labels)] if same_label else [(None, np.arange(len(block)))]
        for label, part in parts:
            lists = SortedLists(block_ids[part], vectors[part], peak)
            for i in np.flatnonzero(labels == label) if same_label else range(len(ids)):
                allowed = lists.ids != ids[i] if same_label else block_labels != labels[i]
                *found, scores = lists.best(wanted[i], allowed, windows[i], k)
                for number, places in enumerate(found):
                    for place in places:
                        yield ids[i], number, lists.ids[place], scores[place]

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in _blocks(batches):
            yield pd.DataFrame(list(of_block(block)), columns=["anchor_id", "number", "id", "score"])

    found = rows.mapInPandas(scan, "anchor_id long, number int, id long, score long")
    order = Window.partitionBy("anchor_id", "number").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _codes(vector: Column, scale: int) -> Column:
    """Components in whole steps of 1 / ``scale``; NULL if one is missing or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Callable[[Column], Column],
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    within: tuple[int, int] = WITHIN,
    scale: int = SCALE,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    A score is the inner product of two vectors in whole steps of 1 / ``scale``;
    higher scores come first, ties by smaller id.  Anchors are the rows whose id
    ``is_anchor`` accepts, and each has its ``positives`` best other rows of the
    same label.  For each of these the ``negatives`` best rows of other labels
    follow whose score lies ``within`` so many percent of the positive's.

    Rows without an id, label or vector, or with a component that is missing or not
    finite, take no part.  Rows that share an id count once, the least of them by
    label, then vector.  Vectors of several lengths are filled up with zeros.
    Scores must fit into 64 bits.  Other columns are ignored.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).alias("label"), _codes(F.col(vector_column), scale).alias("codes"))
    rows = rows.dropna().groupBy("id").agg(F.min(F.struct("label", "codes")).alias("row"))
    rows = kept(rows.select("id", "row.label", "row.codes"))
    anchors = rows.where(is_anchor(F.col("id")))
    groups = -(-anchors.count() // ANCHORS_AT_ONCE)
    low, high = within
    mined = [rows.select(*(F.lit(None).cast(t).alias(c) for c, t in (("anchor_id", "long"), ("positive_id", "long"), ("rank", "int"), ("negative_id", "long"), ("positive_score", "long"), ("negative_score", "long")))).limit(0)]
    for group in range(groups):
        asked = anchors.where(F.pmod(F.xxhash64("id"), F.lit(groups)) == group).toPandas()
        if asked.empty:
            continue
        asked["least"], asked["most"] = [[[LOWEST]] * len(asked), [[HIGHEST]] * len(asked)]
        likes = _search(rows, asked, True, positives).select("anchor_id", "rank", "id", "score").toPandas()
        # Whole percents of whole scores: the bounds are rounded inwards.
        likes["least"], likes["most"] = -(-likes["score"] * low // 100), likes["score"] * high // 100
        likes = likes.sort_values(["anchor_id", "rank"])
        bounds = likes.groupby("anchor_id", as_index=False)[["least", "most"]].agg(list)
        if bounds.empty:
            continue
        asked = asked.drop(columns=["least", "most"]).merge(bounds, left_on="id", right_on="anchor_id")
        named = rows.sparkSession.createDataFrame(likes.assign(number=likes["rank"] - 1)[["anchor_id", "number", "id", "score"]], "of_anchor long, of_number int, positive_id long, positive_score long")
        found = _search(rows, asked, False, negatives)
        found = found.join(named, (F.col("anchor_id") == F.col("of_anchor")) & (F.col("number") == F.col("of_number")))
        mined.append(kept(found.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))))
    return reduce(DataFrame.unionAll, mined)
