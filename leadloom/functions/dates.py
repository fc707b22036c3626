"""Date and time helpers for TIMESTAMP_NTZ values, independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_literal(value: datetime) -> Column:
    """Return `value` as a TIMESTAMP_NTZ literal."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")


def hours_interval(hours: int) -> Column:
    """Return an interval of the given number of hours."""
    return F.expr(f"INTERVAL {hours:d} HOURS")


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday on or before `timestamp`."""
    return F.trunc(F.to_date(timestamp), "week")


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the month containing `timestamp`."""
    return F.trunc(F.to_date(timestamp), "month")


def week_label(week: Column | str) -> Column:
    """Format a week as `dd/MM` for reports. Labels repeat across years; never use one as a key."""
    return F.date_format(week, "dd/MM")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar days from `start` to `end`."""
    return F.datediff(F.to_date(end), F.to_date(start))


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the number of whole seconds from `start_col` to `end_col`."""
    return F.expr(f"CAST({end_col} - {start_col} AS BIGINT)")


def round_to_second(timestamp: Column) -> Column:
    """Round `timestamp` to the nearest second, using half-up rounding."""
    origin = timestamp_literal(datetime.min)
    second = F.expr("INTERVAL 1 SECOND")
    return origin + (timestamp - origin + second / 2).cast("bigint") * second


def descending_time_key(time_col: str) -> Column:
    """Return a sort key that reverses the order of `time_col`, preserving nulls."""
    return F.expr(f"TIMESTAMP_NTZ '1970-01-01 00:00:00' - {time_col}")


def latest_first_sort_keys(time_col: str, id_col: str) -> list[Column]:
    """Return ascending sort keys that order by time descending (nulls first), then id descending."""
    return [descending_time_key(time_col), F.bitwise_not(id_col)]


def parse_timestamp(text: Column) -> Column:
    """Parse `yyyy-MM-dd` or `yyyy-MM-dd HH:mm:ss`; other formats and invalid dates become null."""
    well_formed = text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?\z")
    return F.when(well_formed, text.try_cast("timestamp_ntz"))
