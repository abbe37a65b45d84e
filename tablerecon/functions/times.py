"""Timestamp arithmetic that is independent of the session time zone.

``date_format``, ``date_trunc`` and ``timestamp_diff`` interpret a ``TIMESTAMP_NTZ`` in the session
time zone, so they are off by an hour on days with a daylight saving time transition.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampNTZType, TimestampType

from tablerecon.functions.columns import TypedColumn
from tablerecon.functions.ranges import integer_div

_EPOCH = datetime(1970, 1, 1)


def timestamp_literal(
    timestamp: datetime, data_type: DataType = TimestampNTZType()
) -> Column:
    """Build a literal of either timestamp type. ``F.lit`` would use the system time zone."""
    return F.lit(timestamp.isoformat()).cast(data_type)


def to_timestamp_ntz(timestamp: TypedColumn) -> Column:
    """Convert to ``TIMESTAMP_NTZ``, using UTC for time-zone-aware timestamps."""
    if isinstance(timestamp.type, TimestampType):
        micros = F.unix_micros(timestamp.value)
        return F.timestamp_add("MICROSECOND", micros, timestamp_literal(_EPOCH))
    return timestamp.value


def epoch_micros(timestamp: TypedColumn) -> Column:
    """Return the microseconds since the Unix epoch for either timestamp type."""
    if isinstance(timestamp.type, TimestampType):
        return F.unix_micros(timestamp.value)
    return integer_div(
        timestamp.value - timestamp_literal(_EPOCH), F.lit(timedelta(microseconds=1))
    )


def truncate_to_hour(timestamp: TypedColumn) -> Column:
    """Convert with :func:`to_timestamp_ntz` and truncate to the hour."""
    timestamp_ntz = to_timestamp_ntz(timestamp)
    return F.timestamp_add(
        "HOUR", F.hour(timestamp_ntz), timestamp_ntz.cast("date").cast("timestamp_ntz")
    )


def format_day(timestamp: Column) -> Column:
    """Format a ``TIMESTAMP_NTZ`` as ``yyyy-MM-dd``."""
    return timestamp.cast("date").cast("string")


def format_month(timestamp: Column) -> Column:
    """Format a ``TIMESTAMP_NTZ`` as ``yyyy-MM``."""
    return F.regexp_replace(format_day(timestamp), r"-\d\d$", "")
