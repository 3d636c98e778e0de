"""Streaming reports and metrics, updated as rows arrive.

Late data is always accepted, so there are no watermarks. State holds one counter per period and
department or job, never one per hire, and counts are partially aggregated before the shuffle.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hirehouse.functions.columns import percent
from hirehouse.operators import reports, validate
from hirehouse.operators.skew import get_latest_per_key
from hirehouse.schemas import Schemas
from hirehouse.sources.scratch import cached
from hirehouse.sources.tables import Table
from hirehouse.streaming.runner import StreamRunner, Sink


def start_quarterly_report(
    hires_df: DataFrame,
    departments_df: DataFrame,
    jobs_df: DataFrame,
    target: Table,
    runner: StreamRunner,
) -> StreamingQuery:
    """Maintain a ``[year, quarter, department, job, count]`` report from a stream of hires."""

    def aggregate_by_name(counts_df: DataFrame) -> DataFrame:
        return reports.total(
            reports.join_dimensions(counts_df, departments_df, jobs_df),
            *reports.REPORT_KEY
        )

    counts_by_id_df = reports.count_hires(
        hires_df, "year", "quarter", "department_id", "job_id"
    )
    return _start_publish_query(counts_by_id_df, aggregate_by_name, target, runner)


def start_above_average(
    hires_df: DataFrame, departments_df: DataFrame, target: Table, runner: StreamRunner
) -> StreamingQuery:
    """Keep ``[year, id, department, count]`` for the departments above their year's mean.

    Any hire moves the mean, so the list is derived afresh from the running counts each time, and
    departments that the mean has overtaken drop off it.
    """

    def filter_above_average(counts_df: DataFrame) -> DataFrame:
        return reports.above_average_by_year(counts_df, departments_df).drop(
            "mean_count"
        )

    return _start_publish_query(
        reports.count_hires(hires_df, "year", "department_id"),
        filter_above_average,
        target,
        runner,
    )


def start_ingest_monitor(
    requests_df: DataFrame, schemas: Schemas, target: Table, runner: StreamRunner
) -> StreamingQuery:
    """Maintain ``[window_start, batches, rejected, records, reject_pct]`` metrics by arrival hour."""
    hourly_df = (
        validate.validate_batches(requests_df, schemas)
        .groupBy(F.window("received_at", "1 hour"))
        .agg(
            F.count("*").alias("batches"),
            F.count_if(~validate.is_accepted()).alias("rejected"),
            F.sum("ingested").alias("records"),
        )
        .select(
            F.col("window.start").alias("window_start"),
            "batches",
            "rejected",
            "records",
        )
        .withColumn("reject_pct", percent(F.col("rejected"), F.col("batches")))
    )
    return runner.start_stateful(
        hourly_df, "update", target, _make_upsert_sink(target, ["window_start"])
    )


def _start_publish_query(
    counts_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    target: Table,
    runner: StreamRunner,
) -> StreamingQuery:
    """Start a query that overwrites the target with the transformed running counts.

    Joins run only on the aggregated counts, never on raw rows.
    """

    def overwrite_target(batch_df: DataFrame, token: str) -> None:
        with cached(batch_df):
            # Force evaluation: a join with an empty side skips the other, so state would not update.
            batch_df.count()
            target.replace(transform(batch_df), token)

    return runner.start_stateful(counts_df, "complete", target, overwrite_target)


def _make_upsert_sink(target: Table, key_cols: Sequence[str]) -> Sink:
    """Create a sink that upserts updated aggregates into the target by key."""

    def upsert_batch(updates_df: DataFrame, token: str) -> None:
        if target.exists():
            existing_df = target.read().withColumn("is_update", F.lit(False))
            combined_df = updates_df.withColumn("is_update", F.lit(True)).unionByName(
                existing_df
            )
            updates_df = get_latest_per_key(combined_df, key_cols, ["is_update"]).drop(
                "is_update"
            )
        target.replace(updates_df, token)

    return upsert_batch
