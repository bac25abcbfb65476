"""UTC dates, hours and time windows, computed from epoch values."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    try_subtract,
    unix_micros,
)

from keytide.functions.integers import floor_to_multiple

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def to_millis(duration: timedelta) -> int:
    """Convert ``duration`` to milliseconds."""
    return duration // timedelta(milliseconds=1)


def utc_date(moment: Column) -> Column:
    """Return the UTC date of a timestamp."""
    midnight_micros = floor_to_multiple(unix_micros(moment), to_micros(DAY))
    return date_from_unix_date((midnight_micros / to_micros(DAY)).cast("int"))


def utc_hour(moment: Column) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return (pmod(unix_micros(moment), lit(to_micros(DAY))) / to_micros(HOUR)).cast(
        "int"
    )


def shift_timestamp(moment: Column, duration: timedelta) -> Column:
    """Add exactly ``duration`` to a timestamp, regardless of DST or other local clock changes."""
    return timestamp_micros(unix_micros(moment) + to_micros(duration))


def tumbling_window_start(moment: Column, size: timedelta) -> Column:
    """Return the start of the epoch-aligned tumbling window of length ``size`` that contains a timestamp."""
    return timestamp_micros(floor_to_multiple(unix_micros(moment), to_micros(size)))


def hopping_window_starts(epoch_ms: Column, size: timedelta, hop: timedelta) -> Column:
    """Return the start times, in epoch milliseconds, of all hopping windows that contain ``epoch_ms``.

    Uses integer arithmetic because devices can report any 64-bit value, far outside the timestamp
    range. A start time that underflows 64 bits is null.
    """
    if size % hop:
        raise ValueError("the window size must be a multiple of the hop")
    latest_start = floor_to_multiple(epoch_ms, to_millis(hop))
    return array(
        *(
            try_subtract(latest_start, lit(i * to_millis(hop)))
            for i in range(size // hop)
        )
    )
