"""Date and time helpers that are independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

_US_DATE_PATTERN = r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})\z"
_ISO_DATE_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T][0-9]{2}:[0-9]{2}(?::[0-9]{2})?)?\z"
)


def safe_timestamp(frame: DataFrame, name: str) -> Column:
    """Parse the column as ``timestamp_ntz``, returning null for invalid dates.

    Strings may be ``MM/dd/yyyy``, or ``yyyy-MM-dd`` with an optional ``HH:mm`` or ``HH:mm:ss``
    after a space or ``T``. Dates default to midnight. Zone-aware timestamps are converted to UTC.
    """
    column = F.col(name)
    data_type = frame.schema[name].dataType
    if isinstance(data_type, DateType | TimestampNTZType):
        return column.cast("timestamp_ntz")
    if isinstance(data_type, TimestampType):
        return F.convert_timezone(None, F.lit("UTC"), column.cast("timestamp_ntz"))
    text = F.regexp_replace(F.trim(column.cast("string")), _US_DATE_PATTERN, "$3-$1-$2")
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("timestamp_ntz"))


def elapsed_days(start: Column, end: Column) -> Column:
    """Return elapsed time floored to whole days: 6 days 17 hours is 6, and -1 hour is -1."""
    calendar_days = F.datediff(end, start)
    is_last_day_partial = (end - start) < F.make_dt_interval(calendar_days)
    return calendar_days - is_last_day_partial.cast("long")


def format_utc_timestamp(timestamp: datetime) -> str:
    """The moment on the UTC clock, to the second: ``2024-09-08T17:00:00Z``."""
    return f"{timestamp.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"


def format_utc_column(timestamp: Column) -> Column:
    """Format a ``timestamp_ntz`` column, assumed to be UTC, like :func:`format_utc_timestamp`.

    Avoids ``date_format``, which applies the session time zone and shifts times in a DST gap.
    """
    return F.regexp_replace(timestamp.cast("string"), r" ([0-9:]{8}).*", "T$1Z")
