"""Timezone-naive timestamp utilities.

Every timestamp in the library is a TIMESTAMP_NTZ. Spark's `date_format`, `date_trunc` and `timestampdiff` first
convert such a value to the session time zone, which shifts timestamps that fall into a daylight-saving gap. The
expressions here avoid time zone conversion.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel `valid_to` for the current version of a record.
OPEN_END = datetime(9999, 12, 31)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_literal(value: datetime) -> Column:
    """Return `value` as a TIMESTAMP_NTZ literal. `F.lit` would interpret it in the system time zone."""
    return F.lit(value.isoformat(" ")).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return `end - start` in fractional seconds."""
    return (end - start).cast("decimal(18,6)").cast("double")


def time_bucket(timestamp: Column, width: timedelta) -> Column:
    """Return the index of the time bucket of size `width` that contains `timestamp`."""
    seconds = (timestamp - timestamp_literal(datetime.min)).cast("bigint")
    return F.floor(seconds / int(width.total_seconds()))


def hour_start(timestamp: Column) -> Column:
    """Truncate `timestamp` to the hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.hour(timestamp)
    )


def week_start(timestamp: Column) -> Column:
    """Return the date of the Monday on or before `timestamp`."""
    return F.trunc(timestamp.cast("date"), "week")


def format_timestamp(timestamp: Column) -> Column:
    """Format as `YYYY-MM-DD HH:MM:SS.ffffff`. Readers with nanosecond timestamps can only hold `OPEN_END` as a string."""
    text = timestamp.cast("string")
    return F.when(text.contains("."), F.rpad(text, 26, "0")).otherwise(
        F.concat(text, F.lit(".000000"))
    )


def format_utc_iso(timestamp: Column) -> Column:
    """Format as ISO 8601 with a `+00:00` suffix and six fractional digits, omitted when the fraction is zero."""
    text = timestamp.cast("string")
    padded = F.when(text.contains("."), F.rpad(text, 26, "0")).otherwise(text)
    return F.concat(F.translate(padded, " ", "T"), F.lit("+00:00"))
