"""Calendar helpers: local dates of instants, weekdays, month labels, date spines.

All expressions are independent of the session time zone: a local date is
computed from the instant's epoch microseconds shifted into the report zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _date_lit(d: dt.date | str | Column) -> Column:
    if isinstance(d, Column):
        return d
    if isinstance(d, str):
        d = dt.date.fromisoformat(d)
    return F.lit(d)


def local_date(ts: Column | str, tz: str) -> Column:
    """Calendar date of an instant in the named zone; NULL for NULL."""
    shifted = F.from_utc_timestamp(_col(ts), tz)
    days = F.floor(F.unix_micros(shifted) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def is_weekend(d: Column | str) -> Column:
    """Saturday or Sunday; there are no holidays."""
    return F.weekday(_col(d)) >= 5


def prior_weekday(d: Column | str) -> Column:
    """Latest weekday strictly before ``d``."""
    c = _col(d)
    wd = F.weekday(c)
    return F.when(wd == 0, F.date_sub(c, 3)).when(wd == 6, F.date_sub(c, 2)).otherwise(F.date_sub(c, 1))


def prior_weekday_of(d: dt.date) -> dt.date:
    """Python counterpart of :func:`prior_weekday`, for choosing a run's report date."""
    step = {0: 3, 6: 2}.get(d.weekday(), 1)
    return d - dt.timedelta(days=step)


def month_label(d: Column | str, suffix: str = "summary") -> Column:
    """``YYYY-MM_<suffix>``, the report month a date is filed under."""
    return F.concat(F.date_format(_col(d), "yyyy-MM"), F.lit("_" + suffix))


def date_range(start: dt.date | str | Column, end: dt.date | str | Column) -> Column:
    """Array of dates from start to end inclusive; empty when start > end."""
    s, e = _date_lit(start), _date_lit(end)
    return F.when(s <= e, F.sequence(s, e)).otherwise(F.array().cast("array<date>"))


def weekday_spine(spark: SparkSession, start, end) -> DataFrame:
    """Weekdays from ``start`` through ``end`` inclusive, one row each."""
    days = spark.range(1).select(F.explode(date_range(start, end)).alias("report_date"))
    return days.where(~is_weekend("report_date"))


def rolling_bounds(as_of: dt.date, days: int) -> tuple[dt.date, dt.date] | None:
    """Calendar bounds of the last ``days`` days ending at ``as_of``; None when days <= 0."""
    if days <= 0:
        return None
    return as_of - dt.timedelta(days=days - 1), as_of


def rolling_spine(spark: SparkSession, as_of: dt.date, days: int) -> DataFrame:
    """Weekdays among the last ``days`` calendar days, ``as_of`` included."""
    bounds = rolling_bounds(as_of, days)
    if bounds is None:
        return weekday_spine(spark, as_of, as_of - dt.timedelta(days=1))
    return weekday_spine(spark, *bounds)
