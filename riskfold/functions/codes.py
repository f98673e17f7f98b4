"""Recoding of status strings, outcome labels and ID strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Repayment status codes and their ordinal value: current, then 1, 2, 3 and
# more than 3 months past due.
OVERDUE_STATUS_CODES = {"0": 0, "M1": 1, "M2": 2, "M3": 3, "M3+": 4}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def encode_overdue_status(c, codes: dict[str, int] | None = None) -> Column:
    """Map ``0, M1, M2, M3, M3+`` to 0-4 by exact match; anything else is NULL."""
    codes = OVERDUE_STATUS_CODES if codes is None else codes
    c = _col(c).cast("string")
    expr = None
    for key, val in codes.items():
        expr = (F.when(c == F.lit(key), F.lit(val)) if expr is None
                else expr.when(c == F.lit(key), F.lit(val)))
    return expr.otherwise(F.lit(None)).cast("int")


def recode_label(c, mapping: dict[int, int] | None = None, missing: int = 2) -> Column:
    """Recode a 0/1 label (default: flip it) and give NULL its own class."""
    mapping = {0: 1, 1: 0} if mapping is None else mapping
    c = _col(c)
    expr = F.when(c.isNull(), F.lit(missing))
    for key, val in mapping.items():
        expr = expr.when(c == F.lit(key), F.lit(val))
    return expr.cast("int")


def age_from_id(c, reference_year: int = 2019, start: int = 7, length: int = 4, oldest: int = 120) -> Column:
    """Age as ``reference_year`` minus the birth year in characters 7-10 of an ID.

    A missing ID, or one whose characters are no year of the last ``oldest``
    years, gives 0.
    """
    year = F.substring(_col(c).cast("string"), start, length).try_cast("int")
    return F.when(year.between(reference_year - oldest, reference_year), reference_year - year).otherwise(0).cast("int")
