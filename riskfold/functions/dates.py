"""Date recency features from ``yyyyMM`` month numbers and ``yyyyMMdd`` days."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _as_date(as_of) -> _dt.date:
    if isinstance(as_of, _dt.date):
        return as_of
    return _dt.date.fromisoformat(str(as_of))


def month_start(c) -> Column:
    """First day of a ``yyyyMM`` month number; NULL when it is not a valid month.

    Accepts ints, longs and doubles such as ``201906.0``.
    """
    m = _col(c).cast("double")
    as_long = F.when(m == F.floor(m), m.cast("long"))
    year = F.floor(as_long / 100)
    mon = as_long - year * 100
    ok = as_long.isNotNull() & year.between(1, 9999) & mon.between(1, 12)
    return F.when(ok, F.make_date(year.cast("int"), mon.cast("int"), F.lit(1)))


def days_since_month(c, as_of="2019-06-01", fill_missing: bool = True) -> Column:
    """Days from the 1st of a ``yyyyMM`` month to ``as_of``.

    A NULL month is filled with the as-of month, so it gives the days from the
    1st of that month (0 for an as-of date on the 1st).  Later months give
    negative days and invalid values give NULL.
    """
    d = _as_date(as_of)
    as_of_lit = F.lit(d)
    start = month_start(c)
    days = F.datediff(as_of_lit, start)
    if fill_missing:
        fill_days = (d - d.replace(day=1)).days
        days = F.when(_col(c).isNull(), F.lit(fill_days)).otherwise(days)
    return days.cast("int")


#: Stands for a missing month among day numbers; before the first valid day.
NO_DAY = -1_000_000


def month_day(c) -> Column:
    """Day number (since 1970) of the 1st of a ``yyyyMM`` month, :data:`NO_DAY` for a NULL month, NULL for an invalid one."""
    return F.when(_col(c).isNull(), F.lit(NO_DAY)).otherwise(F.unix_date(month_start(c)))


def days_from(day, as_of) -> Column:
    """Days from a day number of :func:`month_day` to the date ``as_of``; a missing month gives 0."""
    return F.when(_col(day) == NO_DAY, F.lit(0)).otherwise(F.unix_date(_col(as_of)) - _col(day))


def days_since_date(c, as_of="2019-07-22", fill_missing: bool = True) -> Column:
    """Days from a ``yyyyMMdd`` day to ``as_of``.

    A NULL day gives the days from the 1st of the as-of month (21 for
    2019-07-22); invalid days give NULL; later days give negative values.
    """
    d = _as_date(as_of)
    v = _col(c).cast("double")
    as_long = F.when(v == F.floor(v), v.cast("long"))
    ok = as_long.between(10000101, 99991231)
    parsed = F.to_date(F.try_to_timestamp(as_long.cast("string"), F.lit("yyyyMMdd")))
    days = F.datediff(F.lit(d), F.when(ok, parsed))
    if fill_missing:
        days = F.when(_col(c).isNull(), F.lit((d - d.replace(day=1)).days)).otherwise(days)
    return days.cast("int")


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone is."""
    micros = F.unix_micros(_col(ts))
    days = F.floor(micros / F.lit(86_400_000_000)).cast("int")
    return F.date_add(F.lit(_dt.date(1970, 1, 1)), days)


def utc_month(ts) -> Column:
    """``yyyyMM`` month number of a timestamp in UTC."""
    d = utc_date(ts)
    return (F.year(d) * 100 + F.month(d)).cast("int")


def utc_micros(day: str) -> int:
    """Microseconds since the epoch of midnight UTC of an ISO day."""
    d = _as_date(day)
    return (d - _dt.date(1970, 1, 1)).days * 86_400_000_000


def scored_between(ts, first_day: str, last_day: str) -> Column:
    """Timestamp falls on a UTC day from ``first_day`` to ``last_day`` inclusive."""
    lo = utc_micros(first_day)
    hi = utc_micros(last_day) + 86_400_000_000
    m = F.unix_micros(_col(ts))
    return (m >= F.lit(lo)) & (m < F.lit(hi))
