"""Approximate aggregations using mergeable sketches whose size is independent of row count."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirehouse.functions import utc

# 2**14 HyperLogLog registers take about 8 KB and give a standard error near 0.8%.
REGISTER_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
LAG_PERCENTILES = (50, 90, 99)
# A frequent-items sketch with m counters has a maximum error of 3.5 / m times the row count.
COUNTER_ERROR = 3.5
MERGE_GROUPS = 256


def summarise_employees(hires: DataFrame) -> DataFrame:
    """Return ``[year, department_id, hires, sketch]`` with a HyperLogLog sketch of employee ids."""
    valid_hires = hires.filter(
        F.col("id").isNotNull()
        & F.col("datetime").isNotNull()
        & F.col("department_id").isNotNull()
    )
    return valid_hires.groupBy(utc.year("datetime").alias("year"), "department_id").agg(
        F.count("*").alias("hires"),
        F.hll_sketch_agg("id", REGISTER_BITS).alias("sketch"),
    )


def estimate_employees(summaries: DataFrame) -> DataFrame:
    """Estimate distinct ``employees`` from sketches per year and department, per year and overall.

    Rolled-up columns are null in total rows. Summaries from later loads can be appended as is.
    """
    return summaries.rollup("year", "department_id").agg(
        F.sum("hires").alias("hires"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("employees"),
    )


def arrival_lag(records: DataFrame) -> DataFrame:
    """Estimate percentiles of the lag in hours from hire time to arrival, per arrival quarter."""
    lag = utc.elapsed("record.datetime", "received_at", unit=timedelta(hours=1))
    quantiles = F.percentile_approx(
        "lag", [p / 100 for p in LAG_PERCENTILES], QUANTILE_ACCURACY
    )
    return (
        records.withColumn("lag", lag)
        .groupBy(
            utc.year("received_at").alias("year"),
            utc.quarter("received_at").alias("quarter"),
        )
        .agg(
            F.count("lag").alias("records"),
            *(quantiles[i].alias(f"p{p}_hours") for i, p in enumerate(LAG_PERCENTILES)),
        )
        .filter(F.col("records") > 0)
    )


def frequent_values(df: DataFrame, column: str, min_share: float = 0.001) -> DataFrame:
    """Return a column's heavy hitters as ``[<column>, estimated_rows, total_rows]``.

    Reports every value found in at least ``min_share`` of the non-null rows, and none below half
    that threshold. The estimation error is at most ``min_share / 4`` of the rows. Each task emits
    one sketch, and a two-stage merge avoids sending every sketch to a single task.
    """
    max_error = min_share / 4
    n_counters = F.lit(math.ceil(COUNTER_ERROR / max_error))
    n_candidates = F.lit(math.ceil(2 / min_share))
    partial_sketches = (
        df.filter(F.col(column).isNotNull())
        .withColumn("merge_group", F.pmod(F.spark_partition_id(), F.lit(MERGE_GROUPS)))
        .groupBy("merge_group")
        .agg(
            F.call_function("approx_top_k_accumulate", F.col(column), n_counters).alias(
                "sketch"
            ),
            F.count("*").alias("rows"),
        )
    )
    # Use a grouping key so empty partitions emit nothing; Spark cannot serialize an empty sketch.
    merged = partial_sketches.groupBy(F.lit(column).alias("column")).agg(
        F.call_function("approx_top_k_combine", F.col("sketch"), n_counters).alias(
            "sketch"
        ),
        F.sum("rows").alias("total_rows"),
    )
    top_k = F.call_function("approx_top_k_estimate", F.col("sketch"), n_candidates)
    return (
        merged.select(F.inline(top_k), "total_rows")
        .filter(F.col("count") >= (min_share - max_error) * F.col("total_rows"))
        .toDF(column, "estimated_rows", "total_rows")
    )
