"""Date and time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def utc_date(ts) -> Column:
    """Calendar date in UTC of a ``TIMESTAMP`` (an instant)."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_c(ts)) / F.lit(86400)).cast("int"))


def date_key(d) -> Column:
    """``yyyymmdd`` as an integer."""
    d = _c(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def iso_weekday(d) -> Column:
    """1 for Monday to 7 for Sunday."""
    return (F.weekday(_c(d)) + 1).cast("int")


def day_name(d) -> Column:
    """Full English weekday name, unpadded."""
    return F.date_format(_c(d), "EEEE")


def month_name(d) -> Column:
    """Full English month name, unpadded."""
    return F.date_format(_c(d), "MMMM")


def date_parts(d) -> dict[str, Column]:
    """Calendar parts of a date column, keyed by output name."""
    d = _c(d)
    return {
        "year": F.year(d).cast("int"),
        "quarter": F.quarter(d).cast("int"),
        "month": F.month(d).cast("int"),
        "day": F.dayofmonth(d).cast("int"),
        "day_of_year": F.dayofyear(d).cast("int"),
        "iso_week": F.weekofyear(d).cast("int"),
        "iso_weekday": iso_weekday(d),
        "day_name": day_name(d),
        "month_name": month_name(d),
        "is_weekend": F.weekday(d) >= 5,
    }


def whole_seconds(ts) -> Column:
    """Epoch seconds, truncated, of an instant or of a wall-clock time read as UTC.

    ``unix_timestamp`` of a ``TIMESTAMP_NTZ`` ignores the session zone, so a
    difference of two wall-clock times never jumps at a daylight-saving change.
    """
    return F.unix_timestamp(_c(ts))


def hours_between(later, earlier) -> Column:
    """``later - earlier`` in hours, as a double, for two instants."""
    return (F.unix_micros(_c(later)) - F.unix_micros(_c(earlier))) / F.lit(3_600_000_000.0)


def date_series(start, stop) -> Column:
    """Inclusive series of dates, one day apart, to be exploded."""
    return F.sequence(_c(start), _c(stop), F.expr("INTERVAL 1 DAY"))


def utc_iso_text(ts) -> Column:
    """ISO-8601 text of an instant in UTC with a ``Z`` suffix, whatever the session zone."""
    wall = F.convert_timezone(F.current_timezone(), F.lit("UTC"), _c(ts).cast("timestamp_ntz"))
    return F.date_format(wall, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")


def date_text(d, pattern: str = "yyyyMMdd") -> Column:
    """A date as text in a Spark datetime pattern (``yyyyMMdd``, ``EEEE``, ``MMMM``)."""
    return F.date_format(_c(d), pattern)
