"""Column functions for epoch seconds and UTC ``TIMESTAMP_NTZ`` values, independent of the session time zone.

Jobs group and join on integer epoch seconds and convert to timestamps only for output.
``timestamp_seconds`` and ``date_trunc`` are avoided because they use the session time zone and shift times that fall
in a daylight saving time (DST) gap.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_format,
    date_from_unix_date,
    dayofmonth,
    expr,
    floor,
    hour,
    lit,
    month,
    pmod,
    timestamp_add,
    unix_micros,
    weekday,
    when,
    year,
)

HOUR = 3600
DAY = 24 * HOUR

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_ISO_TIME = r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d+)?)?"


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def epoch_to_timestamp(epoch_seconds: Column | str) -> Column:
    """Convert epoch seconds to a UTC ``TIMESTAMP_NTZ``."""
    return timestamp_add("SECOND", epoch_seconds, expr(_EPOCH))


def timestamp_to_epoch(timestamp: Column | str) -> Column:
    """Convert a UTC ``TIMESTAMP_NTZ`` to integer epoch seconds."""
    return (_to_column(timestamp) - expr(_EPOCH)).cast("bigint")


def epoch_to_date(epoch_seconds: Column | str) -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(floor(_to_column(epoch_seconds) / DAY).cast("int"))


def floor_to_hour(epoch_seconds: Column | str) -> Column:
    """Round down to the start of the UTC hour, returning epoch seconds."""
    return _to_column(epoch_seconds) - pmod(epoch_seconds, lit(HOUR))


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 string as ``TIMESTAMP_NTZ``, or null if invalid. Values with an offset are converted to UTC."""
    utc_timestamp = timestamp_add(
        "MICROSECOND", unix_micros(text.try_cast("timestamp_ltz")), expr(_EPOCH)
    )
    return when(text.rlike(_ISO_TIME + r"\z"), text.try_cast("timestamp_ntz")).when(
        text.rlike(_ISO_TIME + r"(Z|[+-]\d\d:\d\d)\z"), utc_timestamp
    )


def weekday_name(date: Column) -> Column:
    """Return the full English weekday name, such as ``Monday``."""
    return date_format(date, "EEEE")


def is_weekend(date: Column) -> Column:
    """Return whether the date is a Saturday or Sunday, regardless of local weekend conventions."""
    return weekday(date) >= 5


def calendar_parts(timestamp: Column) -> dict[str, Column]:
    """Return the calendar attributes of a ``TIMESTAMP_NTZ``, keyed by column name."""
    date = timestamp.cast("date")
    return {
        "date": date,
        "year": year(date),
        "month": month(date),
        "day": dayofmonth(date),
        "weekday": weekday_name(date),
        "hour": hour(timestamp),
        "is_weekend": is_weekend(date),
    }
