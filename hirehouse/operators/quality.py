"""Data quality checks and deduplication for stored tables, which do not enforce constraints.

All operations use aggregations, so hot rows and ids are partially aggregated before the shuffle.
"""

from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from hirehouse.functions.columns import is_blank, named
from hirehouse.operators.backups import BackupManager, Snapshot
from hirehouse.operators.bags import compare_row_counts
from hirehouse.schemas import HIRE_FOREIGN_KEYS, Schemas, get_required_fields
from hirehouse.sources.scratch import checkpoint
from hirehouse.sources.tables import Table


def count_null_violations(
    tables: Mapping[str, DataFrame], schemas: Schemas
) -> DataFrame:
    """Count null and blank values in each non-nullable field, scanning each table once.

    Returns ``[table_name, field, row_count, null_rows, blank_rows, passed]``.
    """
    audits = [
        _count_nulls(df, schemas.get(name, StructType())).select(
            F.lit(name).alias("table_name"),
            "*",
            (F.col("null_rows") == 0).alias("passed"),
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.union, audits)


def find_duplicate_ids(tables: Mapping[str, DataFrame], key: str = "id") -> DataFrame:
    """Find duplicate ids: ``repeated`` if their rows are identical, otherwise ``conflicting``.

    Returns ``[table_name, <key>, row_count, versions, kind]``.
    """
    audits = [
        df.filter(named(key).isNotNull())
        .groupBy(*map(named, df.columns))
        .agg(F.count("*").alias("_copies"))
        .groupBy(F.lit(name).alias("table_name"), named(key))
        .agg(F.sum("_copies").alias("row_count"), F.count("*").alias("versions"))
        for name, df in tables.items()
    ]
    return (
        reduce(DataFrame.union, audits)
        .filter(F.col("row_count") > 1)
        .withColumn(
            "kind", F.when(F.col("versions") == 1, "repeated").otherwise("conflicting")
        )
    )


def get_reference_ids(
    foreign_keys: Mapping[str, str], tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the valid dimension ids for each foreign key as ``[field, ref_id]``."""
    id_dfs = [
        tables[dimension].select(
            F.lit(field).alias("field"), F.col("id").alias("ref_id")
        )
        for field, dimension in foreign_keys.items()
    ]
    return reduce(DataFrame.union, id_dfs)


def find_orphan_keys(
    hires: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Return ``[field, ref_id, hires, first_hire, last_hire]`` for unmatched foreign keys."""
    keys = list(HIRE_FOREIGN_KEYS)
    metric_cols = ["hires", "first_hire", "last_hire"]
    return (
        hires.groupBy(keys)
        .agg(F.count("*"), F.min("datetime"), F.max("datetime"))
        .toDF(*keys, *metric_cols)
        .unpivot(metric_cols, keys, "field", "ref_id")
        .filter(F.col("ref_id").isNotNull())
        .groupBy("field", "ref_id")
        .agg(F.sum("hires"), F.min("first_hire"), F.max("last_hire"))
        .toDF("field", "ref_id", *metric_cols)
        .join(
            get_reference_ids(HIRE_FOREIGN_KEYS, dimensions),
            ["field", "ref_id"],
            "left_anti",
        )
    )


def reconcile(source_df: DataFrame, target_df: DataFrame, key: str = "id") -> DataFrame:
    """Return ``[<key>, status, extract_rows, table_rows]`` for source-to-target mismatches.

    The status is ``only_extract``, ``only_table``, ``repeats`` (only the duplicate counts
    differ) or ``different``.
    """
    source_count = F.col("extract_rows")
    target_count = F.col("table_rows")
    status = (
        F.when(F.sum(target_count) == 0, "only_extract")
        .when(F.sum(source_count) == 0, "only_table")
        .when(F.bool_or((source_count == 0) | (target_count == 0)), "different")
        .when(F.bool_or(source_count != target_count), "repeats")
    )
    return (
        compare_row_counts(source_df, target_df, "extract_rows", "table_rows")
        .filter(named(key).isNotNull())
        .groupBy(named(key))
        .agg(
            status.alias("status"),
            F.sum(source_count).alias("extract_rows"),
            F.sum(target_count).alias("table_rows"),
        )
        .filter(F.col("status").isNotNull())
    )


def select_best_row_per_id(hires: DataFrame) -> DataFrame:
    """Keep one row per id, adding ``merged_rows``, the number of input rows it represents.

    Prefers the row with the fewest nulls, then the latest, then the lowest department, job and
    name, with nulls last in each. For rows with a null id, only exact duplicates are removed.
    """
    value_cols = ["name", "datetime", "department_id", "job_id"]
    sort_keys = [sum(F.col(name).isNull().cast("int") for name in value_cols)]
    latest_first = -F.unix_micros("datetime")
    for value in (latest_first, F.col("department_id"), F.col("job_id"), F.col("name")):
        sort_keys += [value.isNull(), value]
    row = F.struct(*value_cols)
    return (
        hires.groupBy("id", F.when(F.col("id").isNull(), row))
        .agg(
            F.min_by(row, F.struct(*sort_keys)).alias("best"),
            F.count("*").alias("merged_rows"),
        )
        .select("id", "best.*", "merged_rows")
    )


def deduplicate(
    hires: Table, backup_manager: BackupManager, snapshot_time: datetime | None = None
) -> tuple[Snapshot, DataFrame]:
    """Back up and deduplicate the hires table, returning the snapshot and deduplicated rows."""
    snapshot = backup_manager.back_up(hires, snapshot_time)
    deduplicated = checkpoint(select_best_row_per_id(hires.read()))
    hires.replace(deduplicated.drop("merged_rows"))
    return snapshot, deduplicated


def _count_nulls(df: DataFrame, schema: StructType) -> DataFrame:
    """Count nulls and blanks per required field, treating a missing column as all null."""
    field_stats = []
    for field in get_required_fields(schema):
        has_column = field.name in df.columns
        value = named(field.name) if has_column else F.lit(None).cast(field.dataType)
        blank = (
            is_blank(value) if isinstance(field.dataType, StringType) else F.lit(False)
        )
        field_stats.append(
            F.struct(
                F.lit(field.name),
                F.count("*"),
                F.count_if(value.isNull()),
                F.count_if(blank),
            )
        )
    ddl = "struct<field: string, row_count: bigint, null_rows: bigint, blank_rows: bigint>"
    return df.agg(F.array(*field_stats).cast(f"array<{ddl}>").alias("all")).select(
        F.inline("all")
    )
