"""Streaming jobs that replay a dataset out of order, restarting the query between batches."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirehouse.operators.ingest import OUTCOME_LOG, Ingestion
from hirehouse.operators.recovery import create_consistent_reader
from hirehouse.operators.validate import is_accepted, extract_accepted_hires
from hirehouse.plans.backups import BACKUP_TIME
from hirehouse.plans.dataset import Dataset
from hirehouse.plans.workspace import Workspace, split_into_batches
from hirehouse.schemas import DEPARTMENTS, HIRE_SCHEMA, HIRES, JOBS
from hirehouse.sources.local_rows import create_local_df
from hirehouse.streaming import ingest, reports, sessions

NAME_COLUMNS = {DEPARTMENTS: "department", JOBS: "job"}


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the posted batches as a stream and list every record written to a table."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark)
    schemas = dataset.schemas()
    store = workspace.store
    ingestion = Ingestion(schemas, store, keep_origin=True, tables=schemas)
    workspace.replay(
        dataset.requests(),
        lambda requests, run: ingest.start_ingest(requests, ingestion, run),
    )
    ingested_dfs = (
        store.read(table_name).select(
            "batch_id",
            "row_no",
            F.lit(table_name).alias("table_name"),
            (F.col("id") if "id" in schema.names else F.lit(None))
            .try_cast("long")
            .alias("id"),
        )
        for table_name, schema in schemas.items()
    )
    return reduce(DataFrame.union, ingested_dfs)


def stream_ingest_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest posted hires as a stream, deduplicating identical records."""
    workspace = Workspace(spark)
    table = workspace.table(HIRES)
    workspace.replay(
        Dataset(spark, data_dir).requests(),
        lambda requests, run: ingest.start_ingest_once(
            requests, HIRE_SCHEMA, table, run
        ),
    )
    return table.read()


def stream_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each hires CSV extract exactly once as it arrives in the landing directory."""
    workspace = Workspace(spark)
    table = workspace.table(HIRES)
    for batch in split_into_batches(
        Dataset(spark, data_dir).extract_lines(HIRES), "file_name"
    ):
        lines = workspace.land_extracts(batch).stream()
        ingest.start_csv_load(
            lines, HIRE_SCHEMA, table, workspace.run()
        ).awaitTermination()
    if not table.exists():
        return create_local_df(spark, [], f"file_name string, {HIRE_SCHEMA.toDDL()}")
    return table.read()


def stream_dimension_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed dimension changes and return the current department and job names."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark)
    schemas = dataset.schemas()
    targets = {table: workspace.table(f"current_{table}") for table in NAME_COLUMNS}
    for table, name_column in NAME_COLUMNS.items():
        ingest.seed_current_names(
            dataset.stored_table(table), name_column, targets[table]
        )
    workspace.replay(
        dataset.requests(),
        lambda requests, run: ingest.start_dimension_upsert(
            requests, schemas, targets, run
        ),
    )
    dimension_dfs = (
        targets[table]
        .read()
        .select(F.lit(table), "id", name_column, "received_at")
        .toDF("table_name", "id", "name", "updated_at")
        for table, name_column in NAME_COLUMNS.items()
    )
    return reduce(DataFrame.union, dimension_dfs)


def stream_hiring_quarterly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the quarterly report table for all years from a stream of hires."""
    hires, departments, jobs = Dataset(spark, data_dir).star()
    workspace = Workspace(spark)
    report = workspace.table("quarterly_report")
    workspace.replay(
        hires,
        lambda stream, run: reports.start_quarterly_report(
            stream, departments, jobs, report, run
        ),
    )
    return report.read()


def stream_departments_above_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of each year's above-average departments from a stream of posted hires."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark)
    departments = dataset.departments()
    report = workspace.table("above_average")
    workspace.replay(
        dataset.requests(),
        lambda requests, run: reports.start_above_average(
            extract_accepted_hires(requests), departments, report, run
        ),
    )
    return report.read()


def stream_ingest_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly counts of batches, rejections and accepted records from a request stream."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark)
    schemas = dataset.schemas()
    metrics = workspace.table("ingest_metrics")
    workspace.replay(
        dataset.requests(),
        lambda requests, run: reports.start_ingest_monitor(
            requests, schemas, metrics, run
        ),
    )
    return metrics.read()


def stream_upload_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each sender's uploads, starting a new session after a gap of over 30 minutes."""
    workspace = Workspace(spark)
    spans = workspace.table("upload_spans")
    workspace.replay(
        Dataset(spark, data_dir).request_log(),
        lambda requests, run: sessions.start_span_log(requests, spans, run),
    )
    return sessions.sessionize(spans.read())


def backup_during_ingest(
    spark: SparkSession, data_dir: str, at: datetime = BACKUP_TIME
) -> DataFrame:
    """Take a consistent point-in-time backup of all tables while streaming ingestion continues.

    The snapshot point is set after the first group of requests, and the tables are copied while
    the second is ingested. Each table's backup report also includes ``stored_rows`` (its initial
    row count) and the ``batches`` and ``records`` accepted up to the snapshot point. A snapshot
    with no partial batches has ``stored_rows + records`` rows. ``later_records`` counts records
    written to the table but not included in the snapshot.
    """
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark)
    schemas = dataset.schemas()
    store = workspace.store
    initial_tables = dataset.stored_tables()
    for table_name, df in initial_tables.items():
        workspace.working_copy(table_name, df)
    initial_requests, later_requests = split_into_batches(
        dataset.requests(), "batch_id"
    )
    ingestion = Ingestion(schemas, store, tables=schemas)
    run = workspace.run(interval="0 seconds")
    query = ingest.start_ingest(workspace.land(initial_requests), ingestion, run)
    try:
        query.processAllAvailable()
        read_snapshot = create_consistent_reader(store)
        workspace.land(later_requests)
        report = workspace.backups(schemas).back_up_all(read_snapshot, at)
        query.processAllAvailable()
    finally:
        query.stop()
    return _with_ingest_totals(
        report, initial_tables, read_snapshot(OUTCOME_LOG), store.read(OUTCOME_LOG)
    )


def _with_ingest_totals(
    report: DataFrame,
    initial_tables: dict[str, DataFrame],
    snapshot_outcomes: DataFrame,
    final_outcomes: DataFrame,
) -> DataFrame:
    metric_dfs = [
        snapshot_outcomes.filter(is_accepted()).select(
            "table_name",
            F.lit(1).alias("batches"),
            F.col("ingested").alias("records"),
            (-F.col("ingested")).alias("later_records"),
        ),
        final_outcomes.filter(is_accepted()).select(
            "table_name", F.col("ingested").alias("later_records")
        ),
        *(
            df.select(
                F.lit(table_name).alias("table_name"), F.lit(1).alias("stored_rows")
            )
            for table_name, df in initial_tables.items()
        ),
    ]
    metric_columns = ["stored_rows", "batches", "records", "later_records"]
    totals = (
        reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), metric_dfs
        )
        .groupBy("table_name")
        .agg(*(F.sum(column).alias(column) for column in metric_columns))
    )
    return report.join(totals, "table_name", "left").fillna(0, metric_columns)
