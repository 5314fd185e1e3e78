"""Component weights learned from past stress.

The forecast a + b * sum(weight * score) with b >= 0 and weights that are
non-negative and sum to 1 is a linear model with non-negative coefficients.  Its
errors depend on the examples only through sums of products, which Spark adds
up per week; what is solved after that has the size of the calendar and the
number of components, whatever the number of baskets.
"""

from __future__ import annotations

from itertools import combinations, combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stressline import config

TRAINING_SHARE = 0.75
SIZE = len(config.COMPONENTS)


def stress_examples(scores: DataFrame, events: DataFrame, weeks: int = config.OUTCOME_WEEKS) -> DataFrame:
    """day, one column per component, target: every scored week whose next ``weeks`` weeks are over.

    ``target`` is 1 if the basket has a stress day in them.  Scores are moved and
    scaled to -1 to 1, and missing ones count as the middle.
    """
    days = 7 * weeks
    middle = lambda c: F.coalesce((F.max(F.when(F.col("component") == c, F.col("score"))) - 50) / 50, F.lit(0.0)).alias(c)
    scored = scores.filter("score IS NOT NULL").groupBy("basket_id", F.unix_date("week").alias("day")).agg(*map(middle, config.COMPONENTS))
    dated = events.select("basket_id", F.unix_date("date").alias("day"), F.col("is_event").cast("int").alias("event"))
    basket = Window.partitionBy("basket_id")
    both = scored.withColumn("asked", F.lit(True)).unionByName(dated, allowMissingColumns=True).select(
        "day",
        "asked",
        *config.COMPONENTS,
        F.coalesce(F.max("event").over(basket.orderBy("day").rangeBetween(1, days)), F.lit(0)).cast("double").alias("target"),
        F.max(F.when(F.col("event").isNotNull(), F.col("day"))).over(basket).alias("last"),
    )
    return both.filter(F.col("asked") & (F.col("last") >= F.col("day") + days)).drop("asked", "last")


def least_error(products: np.ndarray) -> np.ndarray:
    """Intercept and non-negative coefficients with the least squared error.

    ``products`` sums the products of (1, features, target).  The best solution is the
    plain least-squares one over the features that it uses, so every choice of features
    is solved and the best without negative coefficients taken.
    """
    n = len(products) - 2
    best, least = None, np.inf
    for size in range(n + 1):
        for chosen in combinations(range(1, n + 1), size):
            used = [0, *chosen]
            found = np.linalg.lstsq(products[np.ix_(used, used)], products[used, -1], rcond=None)[0]
            if (found[1:] < 0).any():
                continue
            solution = np.zeros(n + 1)
            solution[used] = found
            error = mean_error(products, solution)
            if error < least:
                best, least = solution, error
    return best


def mean_error(products: np.ndarray, solution: np.ndarray) -> float:
    """Mean squared error of a solution over the examples behind ``products``."""
    difference = np.append(-solution, 1.0)
    return max(float(difference @ products @ difference / products[0, 0]), 0.0)


def fitted_weights(scores: DataFrame, events: DataFrame, component_weights: DataFrame, weeks: int = config.OUTCOME_WEEKS) -> DataFrame:
    """component, weight, train_error, test_error, given_error: learned weights against the hand-set ones.

    The first three quarters of the weeks train, without those whose outcome reaches
    into the rest, and the rest tests.  ``given_error`` is the test error of the weights
    in ``component_weights``, NULL if these sum to 0.  No rows without training examples.
    """
    terms = [F.lit(1.0), *map(F.col, config.COMPONENTS), F.col("target")]
    places = list(combinations_with_replacement(range(SIZE + 2), 2))
    by_day = stress_examples(scores, events, weeks).groupBy("day").agg(F.array(*(F.sum(terms[i] * terms[j]) for i, j in places)).alias("products"))
    given = component_weights.agg(F.array(*(F.coalesce(F.sum(F.when(F.col("component") == c, F.col("weight"))), F.lit(0.0)).cast("double") for c in config.COMPONENTS)))

    def fit(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("day")
        split = days["day"].iloc[int(TRAINING_SHARE * len(days))]

        def products(rows: pd.DataFrame) -> np.ndarray:
            square = np.zeros((SIZE + 2, SIZE + 2))
            for (i, j), value in zip(places, np.sum(np.stack(rows["products"]), axis=0)):
                square[i, j] = square[j, i] = value
            return square

        before = days[days["day"] <= split - 7 * weeks]
        if before.empty:
            return pd.DataFrame(columns=["component", "weight", "train_error", "test_error", "given_error"])
        train, test = products(before), products(days[days["day"] >= split])
        solution = least_error(train)
        slope = solution[1:].sum()
        weight = solution[1:] / slope if slope > 0 else np.full(SIZE, 1 / SIZE)

        given_error = None
        hand_set = np.asarray(days["given"].iloc[0])
        if hand_set.sum() != 0:
            mixed = np.zeros((3, SIZE + 2))
            mixed[0, 0] = mixed[2, -1] = 1
            mixed[1, 1:-1] = hand_set / hand_set.sum()
            given_error = mean_error(mixed @ test @ mixed.T, least_error(mixed @ train @ mixed.T))
        errors = {"train_error": mean_error(train, solution), "test_error": mean_error(test, solution), "given_error": given_error}
        return pd.DataFrame({"component": config.COMPONENTS, "weight": weight, **errors})

    schema = "component string, weight double, train_error double, test_error double, given_error double"
    return by_day.withColumn("given", given.scalar()).groupBy().applyInPandas(fit, schema)
