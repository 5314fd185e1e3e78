"""Regime labels, component display names and the signed sigma text."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from stressline import config


def regime_of(index: Column) -> Column:
    """Regime of an index value; boundaries belong to the upper regime."""
    expr = None
    for lo, hi, label in config.REGIMES:
        cond = (index >= lo) & (index < hi) & ~F.isnan(index)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(config.FALLBACK_REGIME)


def interpretation_of(regime: Column) -> Column:
    expr = None
    for label, interp in config.INTERPRETATIONS.items():
        expr = F.when(regime == label, interp) if expr is None else expr.when(regime == label, interp)
    return expr


def component_label(component: Column) -> Column:
    """Fixed display name of a known component, else its key in title case."""
    known = F.create_map(*[x for k, v in config.COMPONENT_LABELS.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(known[component], F.initcap(F.replace(component, F.lit("_"), F.lit(" "))))


def _format_sigma(v: float | None) -> str:
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return ""
    return f"{v:+.1f}σ"


@F.pandas_udf(StringType())
def _sigma_text_udf(s: pd.Series) -> pd.Series:
    return s.map(_format_sigma)


def sigma_text(sigma: Column) -> Column:
    """Sigma with an explicit sign and one decimal, then 'σ'; '' when NULL.

    Python's formatter rounds the exact binary value (so 0.35 gives +0.3 and
    0.25 gives +0.2); Java's formatter does not, hence a vectorized UDF.  It
    only ever runs on the handful of top movers per basket.
    """
    return _sigma_text_udf(sigma)
