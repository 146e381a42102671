"""Strict parsing and arithmetic for dates and TIMESTAMP_NTZ values, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    floor,
    lit,
    make_dt_interval,
    try_make_timestamp_ntz,
    when,
)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def parse_day(text: Column) -> Column:
    """Parse a yyyy-M-d date with optional zero padding. Return null for other formats and invalid dates."""
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def parse_compact_time(digits: Column) -> Column:
    """Parse a yyyyMMddHHmmss integer as a timestamp. Return null for other lengths and invalid timestamps."""
    year = floor(digits / 10**10)
    month, day, hour, minute, second = (
        floor(digits / 10**shift) % 100 for shift in (8, 6, 4, 2, 0)
    )
    # Spark would roll second 60 over into the next minute.
    well_formed = digits.between(10**13, 10**14 - 1) & (second < 60)
    parts = (part.try_cast("int") for part in (year, month, day, hour, minute, second))
    return when(well_formed, try_make_timestamp_ntz(*parts))


def seconds_between(start: Column, end: Column) -> Column:
    """Return `end - start` in seconds, including fractional seconds."""
    return (end - start).cast("decimal(18, 6)").cast("double")


def whole_days_between(start: Column, end: Column) -> Column:
    """Return `end - start` in 24-hour days, rounded down: a difference of -4 hours gives -1, not 0."""
    return floor(seconds_between(start, end) / SECONDS_PER_DAY).cast("int")


def hour_start(time: Column) -> Column:
    """Truncate a timestamp to the hour. Avoids `date_trunc`, which is affected by the session time zone and DST."""
    return time.cast("date").cast("timestamp_ntz") + make_dt_interval(
        lit(0), F.hour(time)
    )
