"""Epoch and date-string columns that never depend on the session time zone.

``from_unixtime`` and ``date_format`` render in the session time zone, which
made the stored ``created_date`` drift with the machine's clock settings.
These helpers go through ``timestamp_ntz`` arithmetic, so the rendering is
always UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Seconds around the epoch that a timestamp can hold, about 290,000 years each way.
MOST_SECONDS = 9_200_000_000_000
# From 0001-01-01 00:00:00 to 9999-12-31 23:59:59.
FOUR_DIGIT_YEARS = (-62_135_596_800, 253_402_300_799)


def _epoch_ntz() -> Column:
    return F.expr("timestamp_ntz'1970-01-01 00:00:00'")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_seconds(epoch) -> Column:
    """Epoch seconds (double) truncated toward zero to a long; NaN and null give null."""
    return _col(epoch).try_cast("long")


def utc_timestamp_ntz(seconds) -> Column:
    """Whole epoch seconds as a wall-clock ``timestamp_ntz`` in UTC; null beyond its range.

    Milliseconds taken for seconds give a date far in the future, not an error.
    """
    s = _col(seconds).cast("long")
    s = F.when(s.between(-MOST_SECONDS, MOST_SECONDS), s)
    days = F.floor(s / 86_400).cast("int")
    return _epoch_ntz() + F.make_dt_interval(days, F.lit(0), F.lit(0), s - days.cast("long") * 86_400)


def utc_date_string(seconds) -> Column:
    """Whole epoch seconds as 'yyyy-MM-dd HH:mm:ss' in UTC; null outside the years 0001 to 9999.

    Other years need more digits or a sign, which would break the order of the strings.
    """
    s = _col(seconds)
    return F.date_format(utc_timestamp_ntz(F.when(s.between(*FOUR_DIGIT_YEARS), s)), DATE_FORMAT)


def utc_date(seconds) -> Column:
    """The UTC calendar date of whole epoch seconds."""
    return F.to_date(utc_timestamp_ntz(seconds))


def parse_utc_date_string(text) -> Column:
    """Epoch seconds of a 'yyyy-MM-dd HH:mm:ss' string read as UTC; null if unreadable."""
    ts = F.try_to_timestamp(F.concat(_col(text), F.lit("Z")), F.lit(DATE_FORMAT + "X"))
    return F.unix_seconds(ts)

