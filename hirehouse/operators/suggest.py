"""Suggest a department for each hire based on its job."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirehouse.operators.skew import broadcast_if_small

SUGGESTION_COLUMN_TYPES = {"suggested_id": "bigint", "confidence": "double"}


def fit_department_model(hires: DataFrame) -> DataFrame:
    """Compute each job's most frequent department and that department's share of the job's hires.

    Returns ``[job_id, suggested_id, confidence]``. The row with a null ``job_id`` covers all hires
    and serves as the fallback. Ties are broken by the lowest department id. Hires with a null
    department are excluded.
    """
    counts = (
        hires.filter(F.col("department_id").isNotNull())
        .groupBy("department_id", "job_id")
        .count()
        .groupingSets(
            [["department_id", "job_id"], ["department_id"]], "department_id", "job_id"
        )
        .agg(
            F.sum("count").alias("count"), (F.grouping("job_id") == 1).alias("all_jobs")
        )
        .filter(F.col("all_jobs") | F.col("job_id").isNotNull())
    )
    sort_key = F.struct(-F.col("count"), "department_id")
    return counts.groupBy("job_id").agg(
        F.min_by("department_id", sort_key).alias("suggested_id"),
        (F.max("count") / F.sum("count")).alias("confidence"),
    )


def suggest_departments(hires: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``suggested_id`` and ``confidence``, using the fallback for null or unseen jobs."""
    model = broadcast_if_small(model)
    fallback = model.filter(F.col("job_id").isNull()).first()
    return hires.join(model, "job_id", "left").select(
        *hires.columns,
        *(
            F.coalesce(name, F.lit(fallback and fallback[name]).cast(data_type)).alias(
                name
            )
            for name, data_type in SUGGESTION_COLUMN_TYPES.items()
        ),
    )
