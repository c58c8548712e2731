"""Convert epoch times to UTC strings, dates and hours, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_MS = 3_600_000
DAY_MS = 86_400_000

# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59.
FIRST_SECOND = -62_135_596_800
LAST_SECOND = 253_402_300_799


def utc_text(seconds: Column) -> Column:
    """Format epoch seconds as ``yyyy-MM-dd HH:mm:ss``; null outside the years 1 to 9999."""
    timestamp = F.timestamp_add(
        "SECOND", seconds, F.lit("1970-01-01").cast("timestamp_ntz")
    )
    return F.when(seconds.between(FIRST_SECOND, LAST_SECOND), timestamp.cast("string"))


def utc_month(seconds: Column) -> Column:
    """Truncate epoch seconds to the first day of the month; null outside the years 1 to 9999."""
    month_start = F.trunc(utc_day(seconds * 1000), "month")
    return F.when(seconds.between(FIRST_SECOND, LAST_SECOND), month_start)


def utc_day(millis: Column) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return F.date_from_unix_date(F.floor(millis / DAY_MS).cast("int"))


def hour_start(millis: Column) -> Column:
    """Truncate epoch milliseconds to the start of the hour."""
    return millis - F.pmod(millis, F.lit(HOUR_MS))


def log_time_millis(text: Column) -> Column:
    """A log time such as ``1709317688.138`` in exact milliseconds; null if it is not seconds."""
    matches = F.regexp_extract_all(
        text, F.lit(r"\A([0-9]{1,10}(?:\z|\.[0-9]{1,3}))[0-9]*\z")
    )
    return (F.get(matches, 0).cast("decimal(13,3)") * 1000).cast("bigint")
