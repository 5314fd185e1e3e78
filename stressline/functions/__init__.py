"""Column expressions shared by the operators (all JVM-side)."""

from stressline.functions.columns import (
    clip,
    ffill,
    finite_or_null,
    friday_of,
    gate,
    iso_date,
    median_of_sorted,
    numeric_or_null,
    past_rows,
    safe_div,
    strip_ws,
    unicode_ws,
)
from stressline.functions.labels import (
    component_label,
    interpretation_of,
    regime_of,
    sigma_text,
)

__all__ = [
    "clip",
    "component_label",
    "ffill",
    "finite_or_null",
    "friday_of",
    "gate",
    "interpretation_of",
    "iso_date",
    "median_of_sorted",
    "numeric_or_null",
    "past_rows",
    "regime_of",
    "safe_div",
    "sigma_text",
    "strip_ws",
    "unicode_ws",
]
