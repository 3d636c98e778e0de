"""Snapshot ids: a UTC time to the second, such as ``20210304T050607Z``. They sort by age."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirehouse.functions.convert import is_full_match
from hirehouse.functions.utc import as_utc

# The same format expressed for strftime, for Spark's timestamp parser and as a regex.
PYTHON_FORMAT = "%Y%m%dT%H%M%SZ"
SPARK_FORMAT = "yyyyMMdd'T'HHmmssX"
SNAPSHOT_ID_PATTERN = r"(?!0000)\d{8}T(?!24)\d{6}Z"


def format_snapshot_id(dt: datetime) -> str:
    """Format a datetime as a snapshot id."""
    return as_utc(dt).strftime(PYTHON_FORMAT)


def snapshot_time(snapshot_id: Column) -> Column:
    """Parse a snapshot id into a timestamp; null if the id is invalid."""
    parsed = F.try_to_timestamp(snapshot_id, F.lit(SPARK_FORMAT))
    return F.when(is_full_match(snapshot_id, SNAPSHOT_ID_PATTERN), parsed)
