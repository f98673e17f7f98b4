"""Numeric helpers that stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes NULL; every other value, NULL included, is kept.

    Non-floating inputs are cast to double first, so the result is always a
    double column.
    """
    c = _col(c).cast("double")
    return F.nanvl(c, F.lit(None).cast("double"))


def round_half_even(c, places: int) -> Column:
    """Round to ``places`` decimals the way NumPy does: ``rint(x * 10^p) / 10^p``.

    Spark's ``round`` and ``bround`` work on the decimal text of the double,
    so 0.5015 gives 0.502; scaling in binary and rounding half to even gives
    0.501, the value NumPy-based scorecard code reports.
    """
    scale = float(10 ** places)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def safe_divide(num, den) -> Column:
    """``num / den`` as double; NULL for a zero or NULL denominator or NaN operand.

    Never infinity or NaN, and safe under ANSI mode.
    """
    return F.try_divide(nan_to_null(num), nan_to_null(den))
