"""Streaming ingestion of request batches and CSV extracts into tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from hirehouse.functions.columns import named
from hirehouse.operators import validate
from hirehouse.operators.ingest import ARRIVAL_ORDER, Ingestion
from hirehouse.operators.load import complete_rows
from hirehouse.operators.mart import deduplicate_dimension
from hirehouse.operators.skew import get_latest_per_key
from hirehouse.schemas import Schemas, get_table_schema
from hirehouse.sources.scratch import cached
from hirehouse.sources.tables import Table
from hirehouse.streaming.runner import StreamRunner

ARRIVAL_TYPES = dict(zip(ARRIVAL_ORDER, ("timestamp", "bigint", "int"), strict=True))


def start_ingest(
    requests_df: DataFrame, ingestion: Ingestion, runner: StreamRunner
) -> StreamingQuery:
    """Start a stateless query that validates each batch and appends it or logs the rejection reason."""
    return runner.start(ingestion.prepare(requests_df), ingestion.write)


def start_csv_load(
    lines_df: DataFrame, schema: StructType, table: Table, runner: StreamRunner
) -> StreamingQuery:
    """Start a query that appends the complete rows of each new extract, with their ``file_name``."""
    return runner.start(
        complete_rows(lines_df, schema, keep=["file_name"]), table.append
    )


def start_ingest_once(
    requests_df: DataFrame, schema: StructType, table: Table, runner: StreamRunner
) -> StreamingQuery:
    """Start a query that appends accepted records, deduplicated over the stream's entire history.

    State tracks the first and last micro-batch containing each record; a record is new when the two
    match. Unlike ``dropDuplicates``, an aggregation combines duplicates before the shuffle. State
    grows with the table, so it is stored on disk.
    """
    records_df = validate.extract_accepted_records(requests_df, table.name, schema)
    new_records_df = (
        records_df.select("record.*", F.current_timestamp().alias("_batch_time"))
        .groupBy(*map(named, schema.names))
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )
    return runner.start_stateful(
        new_records_df, "update", table, table.append, growing=True
    )


def seed_current_names(dimension_df: DataFrame, name_col: str, target: Table) -> None:
    """Seed a ``start_dimension_upsert`` target from a stored dimension, unless the target exists."""
    null_arrival_cols = {
        column: F.lit(None).cast(dtype) for column, dtype in ARRIVAL_TYPES.items()
    }
    if not target.exists():
        target.replace(
            deduplicate_dimension(dimension_df, name_col).withColumns(null_arrival_cols)
        )


def start_dimension_upsert(
    requests_df: DataFrame,
    schemas: Schemas,
    targets: Mapping[str, Table],
    runner: StreamRunner,
) -> StreamingQuery:
    """Start a query that upserts the latest record per ``id`` into each dimension's target table.

    Rows retain their ``received_at``, ``batch_id`` and ``row_no``, so a late-arriving record never
    overwrites a newer one. A dimension is rewritten only if the micro-batch has records for it.
    """
    record_cols = {name: f"records_{i}" for i, name in enumerate(targets)}
    accepted_df = (
        validate.validate_batches(
            requests_df, {name: get_table_schema(schemas, name) for name in targets}
        )
        .filter(validate.is_accepted())
        .select(
            "received_at",
            "batch_id",
            *(
                validate.converted_records(name, schemas[name]).alias(col)
                for name, col in record_cols.items()
            ),
        )
    )

    def upsert_batch(batch_df: DataFrame, token: str) -> None:
        with cached(batch_df):
            for name, table in targets.items():
                records_df = validate.with_row_numbers(
                    batch_df, record_cols[name], "record"
                )
                updates_df = records_df.select("record.*", *ARRIVAL_ORDER).filter(
                    F.col("id").isNotNull()
                )
                if not updates_df.isEmpty():
                    latest_df = get_latest_per_key(
                        updates_df.unionByName(table.read()), ["id"], ARRIVAL_ORDER
                    )
                    table.replace(latest_df, token)

    return runner.start(accepted_df, upsert_batch)
