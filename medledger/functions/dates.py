"""Date parsing, month labels and time-zone-free date arithmetic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_date(text) -> Column:
    """A date from text that is exactly ``yyyy-MM-dd`` after trimming, else NULL.

    Other layouts (``MM/dd/yyyy``, free text) and impossible dates give NULL instead of
    failing the job, since drops are not validated upstream.
    """
    t = F.trim(_col(text))
    return F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), t.try_cast("date"))


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int"))


def month_label(date) -> Column:
    """Six-digit ``yyyyMM`` text of a date; NULL for a NULL date."""
    return F.date_format(_col(date), "yyyyMM")


def year_range(date, year: int) -> Column:
    """True for dates in one calendar year.

    Written as a half-open range so the predicate reaches the Parquet scan as two
    pushed filters (``year(d) = y`` would only push ``IsNotNull``).
    """
    d = _col(date)
    return (d >= F.lit(dt.date(year, 1, 1))) & (d < F.lit(dt.date(year + 1, 1, 1)))


def ts_literal(value: dt.datetime) -> Column:
    """A timestamp literal for an instant; naive datetimes are taken as UTC."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    micros = int(value.timestamp()) * 1_000_000 + value.microsecond
    return F.timestamp_micros(F.lit(micros))
