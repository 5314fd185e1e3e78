"""Expression helpers: clipping, gated windows, fills, dates and numbers."""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

# Runs of white space as Python's ``str.isspace`` sees them: Java's Unicode
# white space plus the four information separators \x1c-\x1f.
UNICODE_WS = r"(?U)[\s\x1c-\x1f]+"


def unicode_ws() -> str:
    return UNICODE_WS


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space (Unicode aware)."""
    return F.regexp_replace(c, r"^(?U)[\s\x1c-\x1f]+|(?U)[\s\x1c-\x1f]+$", "")


def clip(x: Column, lo: Column | float, hi: Column | float) -> Column:
    """Clip into [lo, hi]; NULL stays NULL (unlike ``greatest``/``least``)."""
    lo_c = lo if isinstance(lo, Column) else F.lit(lo)
    hi_c = hi if isinstance(hi, Column) else F.lit(hi)
    return F.when(x.isNull(), None).when(x < lo_c, lo_c).when(x > hi_c, hi_c).otherwise(x)


def safe_div(a: Column, b: Column) -> Column:
    """a / b, NULL when b is 0 or either side is NULL."""
    return F.try_divide(a, b)


def finite_or_null(x: Column) -> Column:
    """NaN and +/-infinity become NULL."""
    return F.when(F.isnan(x) | (F.abs(x) == float("inf")), None).otherwise(x)


NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def numeric_or_null(text: Column) -> Column:
    """Parse a decimal number; anything else becomes NULL.

    The pattern comes first, because a cast alone also takes type suffixes
    such as the one of '1.5d'.
    """
    t = F.trim(text)
    return F.when(t.rlike(NUMBER), t.try_cast("double"))


def bound(value: Column, body) -> Column:
    """``body(value)`` with ``value`` worked out once per row.

    Inside the lambda of a higher-order function a plain reference to a
    computed value would be worked out again for every element.
    """
    return F.transform(F.array(value), body)[0]


def iso_date(text: Column) -> Column:
    """An ISO calendar date (YYYY-MM-DD, optionally with a time and offset).

    The instant is converted to UTC before the date is taken.  Anything
    else, including impossible dates such as 2019-02-30, gives NULL.
    """
    t = F.trim(text)
    ts = t.try_cast("timestamp")
    return F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}([T ].*)?$"), F.to_date(ts))


def friday_of(d: Column) -> Column:
    """The Friday on or after a date (weeks run Saturday to Friday)."""
    return F.next_day(F.date_sub(d, 1), "FRI")


def past_rows(spec: WindowSpec, n: int) -> WindowSpec:
    """The current row and the ``n - 1`` rows before it."""
    return spec.rowsBetween(-(n - 1), Window.currentRow)


def ffill(x: Column, spec: WindowSpec) -> Column:
    """Carry the latest non-NULL value forward without limit."""
    return F.last(x, ignorenulls=True).over(spec.rowsBetween(Window.unboundedPreceding, Window.currentRow))


def gate(value: Column, counted: Column, spec: WindowSpec, n: int, min_count: int) -> Column:
    """``value`` where the frame of ``n`` rows holds ``min_count`` non-NULL ``counted``."""
    return F.when(F.count(counted).over(past_rows(spec, n)) >= min_count, value)


def median_of_sorted(a: Column) -> Column:
    """Median of a sorted, NULL-free array; NULL when it is empty."""
    n = F.size(a)
    mid = F.floor(n / 2).cast("int")
    odd = F.get(a, mid)
    even = (F.get(a, mid - 1) + F.get(a, mid)) / 2
    return F.when(n == 0, None).when(n % 2 == 1, odd).otherwise(even)
