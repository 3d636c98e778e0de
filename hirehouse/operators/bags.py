"""Null-safe comparison of tables as multisets (bags), counting duplicate rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirehouse.functions.columns import named


def compare_row_counts(
    left: DataFrame, right: DataFrame, left_name: str, right_name: str
) -> DataFrame:
    """Return each distinct row from either DataFrame with its occurrence count on each side.

    Aggregating the union avoids a join and combines duplicates before the shuffle.
    """
    columns = [named(name) for name in left.columns]
    combined = left.withColumn("_is_left", F.lit(True)).unionByName(
        right.withColumn("_is_left", F.lit(False))
    )
    return combined.groupBy(*columns).agg(
        F.count_if(F.col("_is_left")).alias(left_name),
        F.count_if(~F.col("_is_left")).alias(right_name),
    )
