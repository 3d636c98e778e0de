"""Casts from raw strings to declared types. Values that cannot be cast become null.

Spark's casts trim whitespace and accept ``2021`` as a timestamp, so misaligned or padded fields
could pass as valid. Integers, dates and timestamps are therefore validated against a regex first.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    IntegralType,
    MapType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

INTEGER_PATTERN = r"[+-]?\d+"
DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
ZONE_OFFSET_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"

# Posted records use yyyy-MM-dd HH:mm:ss timestamps. Extracts may use any ISO date or date-time.
POSTED_TIMESTAMP_PATTERN = rf"{DATE_PATTERN} \d\d:\d\d:\d\d"
ISO_SECONDS_PATTERN = rf"{DATE_PATTERN}[T ]\d\d:\d\d:\d\d(?:\.\d+)?"
ISO_MINUTES_PATTERN = rf"{DATE_PATTERN}[T ]\d\d:\d\d"


def is_full_match(text: Column, pattern: str) -> Column:
    """Return whether the pattern matches the entire string."""
    return text.rlike(rf"\A(?:{pattern})\z")


def cast_csv_value(text: Column, data_type: DataType) -> Column:
    """Cast a CSV field. Timestamps are ISO dates or date-times, in UTC if no offset is given."""
    if not isinstance(data_type, TimestampType):
        return _cast_value(text, data_type)
    normalized = (
        F.when(is_full_match(text, ISO_SECONDS_PATTERN + ZONE_OFFSET_PATTERN), text)
        .when(is_full_match(text, ISO_SECONDS_PATTERN), F.concat(text, F.lit("Z")))
        .when(is_full_match(text, DATE_PATTERN), F.concat(text, F.lit("T00:00:00Z")))
        .when(is_full_match(text, ISO_MINUTES_PATTERN), F.concat(text, F.lit(":00Z")))
        .when(
            is_full_match(text, ISO_MINUTES_PATTERN + ZONE_OFFSET_PATTERN),
            F.regexp_replace(text, ISO_MINUTES_PATTERN, "$0:00"),
        )
    )
    return normalized.try_cast(data_type)


def cast_posted_value(text: Column, data_type: DataType) -> Column:
    """Cast a value from a posted record. Timestamps are ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    if not isinstance(data_type, TimestampType):
        return _cast_value(text, data_type)
    return F.when(
        is_full_match(text, POSTED_TIMESTAMP_PATTERN),
        F.concat(text, F.lit("Z")).try_cast(data_type),
    )


def _cast_value(text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, IntegralType):
        return F.when(is_full_match(text, INTEGER_PATTERN), text.try_cast(data_type))
    if isinstance(data_type, DateType | TimestampNTZType):
        return F.when(
            is_full_match(text, f"{ISO_SECONDS_PATTERN}|{DATE_PATTERN}"),
            text.try_cast(data_type),
        )
    if isinstance(data_type, ArrayType | MapType | StructType):
        return F.from_json(text, data_type, {"timeZone": "UTC"})
    return text.try_cast(data_type)
