"""Invoice time parsing and day arithmetic.

Invoice dates land as text in two shapes: US style ``M/d/yyyy H:mm`` (month, day and
hour may drop their leading zero) and ISO ``yyyy-MM-dd HH:mm:ss``. Parsing goes through
an anchored regular expression and ``try_make_timestamp_ntz``, so it never depends on
the session time zone, rejects surrounding spaces and impossible dates, and stays
inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two accepted invoice date shapes, anchored so that surrounding spaces and line ends fail.
US_DATE_SHAPE = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})\z"
ISO_DATE_SHAPE = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):([0-5]\d)\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _part(text: Column, shape: str, idx: int) -> Column:
    return F.regexp_extract(text, shape, idx).cast("int")


def _us_ts(text: Column) -> Column:
    return F.when(
        text.rlike(US_DATE_SHAPE),
        F.try_make_timestamp_ntz(
            _part(text, US_DATE_SHAPE, 3),
            _part(text, US_DATE_SHAPE, 1),
            _part(text, US_DATE_SHAPE, 2),
            _part(text, US_DATE_SHAPE, 4),
            _part(text, US_DATE_SHAPE, 5),
            F.lit(0),
        ),
    )


def _iso_ts(text: Column) -> Column:
    return F.when(
        text.rlike(ISO_DATE_SHAPE),
        F.try_make_timestamp_ntz(
            _part(text, ISO_DATE_SHAPE, 1),
            _part(text, ISO_DATE_SHAPE, 2),
            _part(text, ISO_DATE_SHAPE, 3),
            _part(text, ISO_DATE_SHAPE, 4),
            _part(text, ISO_DATE_SHAPE, 5),
            _part(text, ISO_DATE_SHAPE, 6),
        ),
    )


def invoice_ts(text: str | Column) -> Column:
    """Invoice date text to a zone-less timestamp; NULL when neither shape matches."""
    t = _col(text)
    return F.coalesce(_us_ts(t), _iso_ts(t))


def invoice_date_format(text: str | Column) -> Column:
    """'us' or 'iso' for the shape that parsed the text, NULL when none did."""
    t = _col(text)
    return (
        F.when(_us_ts(t).isNotNull(), F.lit("us"))
        .when(_iso_ts(t).isNotNull(), F.lit("iso"))
    )


def elapsed_days(start: str | Column, end: str | Column) -> Column:
    """Completed 24-hour periods from ``start`` to ``end`` (not calendar days)."""
    return F.timestamp_diff("DAY", _col(start), _col(end))


def month_start(ts: str | Column) -> Column:
    """First day of the calendar month of a timestamp, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def ntz_literal(value) -> Column:
    """A zone-less timestamp literal from a date, datetime or ISO text.

    The value goes through its ISO text, so the wall-clock time is kept whatever the
    Python process's or the session's time zone is.
    """
    import datetime as dt

    if isinstance(value, dt.datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = value.isoformat() + " 00:00:00"
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")
