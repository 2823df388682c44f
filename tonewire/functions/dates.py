"""Calendar arithmetic in UTC, whatever time zone the session has."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    lit,
    pmod,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_micros,
)

SECONDS_PER_DAY = 86_400
MICROS_PER_DAY = SECONDS_PER_DAY * 1_000_000


def utc_date(instant: Column | str) -> Column:
    """The UTC date on which an instant falls."""
    micros = unix_micros(instant)
    midnight = micros - pmod(micros, lit(MICROS_PER_DAY))
    return date_from_unix_date((midnight / MICROS_PER_DAY).cast("int"))


def utc_month(instant: Column | str) -> Column:
    """The first day of the UTC month in which an instant falls."""
    return trunc(utc_date(instant), "month")


def week_start(day: Column | str) -> Column:
    """The Monday on or before a date."""
    return trunc(day, "week")


def utc_midnight(day: Column | str) -> Column:
    """The instant at which a date begins in UTC."""
    return timestamp_seconds(unix_date(day).cast("long") * SECONDS_PER_DAY)
