"""Date and time functions. Results for wall-clock input do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from georec.functions.columns import as_column

# Six-hour buckets of the day, starting at midnight.
DAYPARTS = ("night", "morning", "day", "evening")
HOURS_PER_DAYPART = 6
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
EXACT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# Weekdays as numbered by Spark's dayofweek.
SUNDAY, WEDNESDAY, SATURDAY = 1, 4, 7


def daypart_index(time: Column | str) -> Column:
    """Return the index in ``DAYPARTS`` of the daypart that contains ``time``."""
    return F.floor(F.hour(time) / HOURS_PER_DAYPART).cast("int")


def daypart(time: Column | str) -> Column:
    """Return ``night``, ``morning``, ``day`` or ``evening``, or null if ``time`` is null."""
    return F.get(F.lit(list(DAYPARTS)), daypart_index(time))


def calendar_date(time: Column | str) -> Column:
    """Return the wall-clock date of ``time``."""
    return as_column(time).cast("date")


def day_key(time: Column | str, key_type: str = "date") -> Column:
    """Return the daily grouping key: ``date``, or ``dayofmonth`` to group across months."""
    key_funcs = {"date": calendar_date, "dayofmonth": F.dayofmonth}
    if key_type not in key_funcs:
        raise ValueError(f"day must be one of {sorted(key_funcs)}, not {key_type!r}")
    return key_funcs[key_type](time)


def is_weekend(time: Column | str) -> Column:
    """Return whether ``time`` falls on a Saturday or Sunday."""
    return F.dayofweek(time).isin(SATURDAY, SUNDAY)


def utc_date(epoch_seconds: Column | str) -> Column:
    """Convert Unix epoch seconds to a UTC date."""
    return F.date_from_unix_date(
        F.floor(as_column(epoch_seconds) / SECONDS_PER_DAY).cast("int")
    )


def hour_start(time: Column | str) -> Column:
    """Truncate ``time`` to the wall-clock hour; ``date_trunc`` would shift it at DST changes."""
    midnight = calendar_date(time).cast("timestamp_ntz")
    return midnight + F.make_dt_interval(hours=F.hour(time))


def seconds_between(start: Column | str, stop: Column | str) -> Column:
    """Return the wall-clock difference between two timestamps in fractional seconds."""
    return (as_column(stop) - as_column(start)).cast("decimal(20, 6)").cast("double")
