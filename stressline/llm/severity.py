"""Severity of toxic language by cumulative-link ordinal regression.

A text is described by which marked words and word beginnings it holds.  One
weight per mark is shared by all grades; ordered thresholds on the weighted sum
part the grades, and the expected grade is the text's severity.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stressline.llm.common import kept

# Fitting reads at most this many labelled texts of each class, weighted to stand
# for all of it; scoring reads every text.
SAMPLE = 4_000
# A mark must tell the classes apart beyond what chance gives among millions of words.
LEAST_CHI_SQUARE = 30.0

WORD = re.compile(r"[^\W\d_]+")
BEGINNINGS = (4, 5, 6)


def features(text: str | None) -> set[str]:
    """Distinct words in lower case, and their beginnings marked with a star."""
    words = set(WORD.findall((text or "").lower()))
    return words.union(*({w[:n] + "*" for w in words if len(w) > n} for n in BEGINNINGS))


@dataclass(frozen=True)
class SeverityModel:
    """Weight of each mark and the rising thresholds between the grades."""

    weights: dict[str, float]
    thresholds: tuple[float, ...]

    def chances(self, text: str | None) -> np.ndarray:
        """Probability of reaching each grade from 1 on."""
        total = sum(self.weights[f] for f in features(text) & self.weights.keys())
        return 1 / (1 + np.exp(np.array(self.thresholds) - total))


def sample_labels(labels: DataFrame, id_column: str, label_column: str, size: int) -> DataFrame:
    """(label_id, toxic, weight): at most ``size`` labelled ids of each class, chosen by hash.

    ``weight`` is the number of labelled ids of the class that each one stands for.
    """
    rows = labels.select(F.col(id_column).alias("label_id"), F.col(label_column).cast("int").alias("toxic")).dropna()
    rows = kept(rows.groupBy("label_id").agg(F.max("toxic").alias("toxic")))
    totals = {r["toxic"]: r["count"] for r in rows.where("toxic IN (0, 1)").groupBy("toxic").count().collect()}

    def of_class(toxic: int) -> DataFrame:
        chosen = rows.where(F.col("toxic") == toxic).orderBy(F.xxhash64("label_id"), "label_id").limit(size)
        return chosen.withColumn("weight", F.lit(max(1.0, totals.get(toxic, 0) / size)))

    return of_class(1).unionAll(of_class(0))


def _fit(held: np.ndarray, grades: np.ndarray, row_weights: np.ndarray, n_grades: int, rounds: int = 400, penalty: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds of greatest penalised likelihood, by adaptive gradient steps."""
    n, m = held.shape
    share = (row_weights / row_weights.mean())[:, None]
    state = np.concatenate([np.zeros(m), [1.0], np.zeros(n_grades - 2)])
    mean, square = np.zeros_like(state), np.zeros_like(state)
    for step in range(1, rounds + 1):
        weights, gaps = state[:m], np.exp(state[m + 1 :])
        cuts = state[m] + np.concatenate([[0.0], np.cumsum(gaps)])
        below = 1 / (1 + np.exp(np.clip(held @ weights[:, None] - cuts, -30, 30)))  # chance of a grade up to each cut
        full = np.hstack([np.zeros((n, 1)), below, np.ones((n, 1))])
        slope = full * (1 - full)
        rows = np.arange(n)
        chance = np.maximum(full[rows, grades + 1] - full[rows, grades], 1e-12)
        by_cut = np.zeros_like(full)
        by_cut[rows, grades + 1] -= slope[rows, grades + 1] / chance
        by_cut[rows, grades] += slope[rows, grades] / chance
        by_cut *= share
        to_cuts = by_cut[:, 1:-1].mean(axis=0)
        to_sum = -by_cut.sum(axis=1)
        later = to_cuts[::-1].cumsum()[::-1]
        gradient = np.concatenate([held.T @ to_sum / n + penalty * weights, [later[0]], later[1:] * gaps])
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        state -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return state[:m], state[m] + np.concatenate([[0.0], np.cumsum(np.exp(state[m + 1 :]))])


def fit_severity(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    sample: int = SAMPLE,
) -> SeverityModel:
    """Fit grades 0 (clean), 1 (mild) and 2 (severe) on a bounded sample of labelled texts.

    The labels tell toxic from clean only, so the upper grade is derived: a labelled
    toxic text counts as severe if it holds more distinct marks than the median
    toxic text.  A severity above 1 thus means much marked language.  Sampled
    texts are weighted, so that toxic ones are as rare as among all labels.  Labels
    that are NULL or have no text are ignored; without a telling mark every
    text gets severity near zero.
    """
    chosen = F.broadcast(sample_labels(labels, id_column, label_column, sample))  # at most 2 * sample rows
    held_by = F.udf(lambda t: sorted(features(t)), "array<string>", useArrow=True)
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("sample_text")).join(chosen, F.col("id") == F.col("label_id"))
    texts = kept(texts.select("id", "toxic", "weight", held_by("sample_text").alias("held")))
    sizes = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    bad, good = sizes.get(1, 0), sizes.get(0, 0)
    if not bad or not good:
        return SeverityModel({}, (5.0, 10.0))
    counts = texts.select("toxic", F.explode("held").alias("mark")).groupBy("mark").agg(F.sum("toxic").alias("a"), F.sum(1 - F.col("toxic")).alias("b"))
    n = bad + good
    chi = F.expr(f"{n}D * power(a * {good}D - b * {bad}D, 2) / ((a + b) * ({n}D - a - b + 0.5) * {bad}D * {good}D)")
    telling = counts.where(F.col("a") * good > F.col("b") * bad * 5).withColumn("chi", chi).where(F.col("chi") >= LEAST_CHI_SQUARE)
    names = [r["mark"] for r in telling.orderBy(F.desc("chi"), "mark").collect()]  # of the bounded sample
    if not names:
        return SeverityModel({}, (5.0, 10.0))
    rows = texts.select("toxic", "weight", F.array_intersect("held", F.array(*map(F.lit, names))).alias("held")).collect()  # the bounded sample
    place = {name: k for k, name in enumerate(names)}
    held = np.zeros((len(rows), len(names)), np.float32)
    for k, row in enumerate(rows):
        held[k, [place[name] for name in row["held"]]] = 1
    toxic, marked = np.array([r["toxic"] for r in rows]), held.sum(axis=1)
    grades = toxic * (1 + (marked > np.median(marked[toxic == 1])))
    weights, thresholds = _fit(held, grades.astype(int), np.array([r["weight"] for r in rows]), 3)
    return SeverityModel(dict(zip(names, map(float, weights))), tuple(map(float, thresholds)))


def severity(text: Column, model: SeverityModel) -> Column:
    """struct(severity, toxic) of each text: its expected grade, and whether a grade above 0 is likelier than not.

    NULL and empty texts hold no marks.
    """

    @F.pandas_udf("severity double, toxic boolean")
    def score(texts: pd.Series) -> pd.DataFrame:
        chances = [model.chances(t) for t in texts]
        return pd.DataFrame({"severity": [float(c.sum()) for c in chances], "toxic": [bool(c[0] > 0.5) for c in chances]})

    return score(text)
