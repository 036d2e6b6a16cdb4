"""Date and time-of-day functions. All values are timezone-naive, so results do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import date_add, expr, last_day, trunc

SECONDS_PER_DAY = 86_400
GRAINS = ("week", "month")

_CLOCK_TIME_PATTERN = r"^([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def is_clock_time(time: str) -> str:
    """Return a SQL predicate that checks whether ``time`` is ``H:mm:ss`` or ``HH:mm:ss``, up to 23:59:59."""
    return f"{time} rlike r'{_CLOCK_TIME_PATTERN}'"


def hour_of_day(time: str = "order_time") -> Column:
    """Return the hour (0 to 23) of a time string, or null if the time is invalid."""
    return expr(
        f"if({is_clock_time(time)}, try_cast(substring_index({time}, ':', 1) as bigint), null)"
    )


def month_key(date: str = "order_date") -> Column:
    """Return the year and month as a string, such as ``2026-03``."""
    return expr(f"date_format({date}, 'yyyy-MM')")


def iso_weekday(date: str = "order_date") -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return expr(f"weekday({date}) + 1")


def period_start(grain: str, date: str = "order_date") -> Column:
    """Return the first day of the week (Monday) or month that contains ``date``."""
    validate_grain(grain)
    return trunc(date, grain)


def period_end(grain: str, date: str = "order_date") -> Column:
    """Return the last day of the week (Sunday) or month that contains ``date``."""
    return (
        last_day(date) if grain == "month" else date_add(period_start(grain, date), 6)
    )


def validate_grain(grain: str) -> None:
    """Reject an unknown grain, for which Spark's date functions would silently return nulls."""
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}, not {grain!r}")


def to_epoch_seconds(date: str = "order_date", time: str = "order_time") -> Column:
    """Convert a date and time to seconds since 1970-01-01 00:00:00. The time must satisfy :func:`is_clock_time`."""
    hours = f"try_cast(substring_index({time}, ':', 1) as int)"
    minutes = f"try_cast(substr({time}, -5, 2) as int)"
    seconds = f"try_cast(substr({time}, -2) as int)"
    return expr(
        f"unix_date({date}) * {SECONDS_PER_DAY}L + {hours} * 3600 + {minutes} * 60 + {seconds}"
    )


def to_local_timestamp(epoch_seconds: str) -> Column:
    """Convert a result of :func:`to_epoch_seconds` to a ``timestamp_ntz``."""
    return expr(
        f"timestamp_ntz '1970-01-01 00:00:00' + ({epoch_seconds}) * interval '1' second"
    )


def time_slot_index(epoch_seconds: str, slot_seconds: int) -> str:
    """Return SQL for the index of the fixed-length slot containing ``epoch_seconds``. Handles times before 1970."""
    return f"(({epoch_seconds}) - pmod({epoch_seconds}, {slot_seconds})) div {slot_seconds}"
