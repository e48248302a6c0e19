"""Validated casts for event strings. Invalid input returns null, with or without ANSI mode.

Spark's built-in casts are too permissive for keys and timestamps: they accept `7.0`, `yes` or a bare year. Each
conversion therefore validates the format of the entire string first.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_NUMBER_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
_TIMESTAMP_PATTERN = r"\A((?!0000)\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)(?:Z|[+-]\d\d:\d\d)?\z"


def to_integer(text: Column) -> Column:
    """Parse a signed 32-bit integer and widen it to BIGINT to match the table schemas."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("int").cast("bigint"))


def to_number(text: Column) -> Column:
    """Parse a finite double with `.` as the decimal separator. `NaN`, `0,5` and `1e999` return null."""
    number = text.try_cast("double")
    return F.when(
        text.rlike(_NUMBER_PATTERN), F.when(F.abs(number) < float("inf"), number)
    )


def to_flag(text: Column) -> Column:
    """Parse a boolean, accepting only the exact strings `true` and `false`."""
    return F.when(text.isin("true", "false"), text == "true")


def to_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp as the producer's local time. Any UTC offset is dropped, not applied."""
    return F.regexp_extract(text, _TIMESTAMP_PATTERN, 1).try_cast("timestamp_ntz")


def convert(text: Column, data_type: str) -> Column:
    """Convert `text` to `data_type`, which must be one of the column types used by the tables."""
    if data_type == "string":
        return text
    return {"bigint": to_integer, "boolean": to_flag, "timestamp_ntz": to_time}[
        data_type
    ](text)
