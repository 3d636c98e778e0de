"""Jobs that write and read the hiring tables over JDBC.

Each job uses its ``database`` argument, or else the JDBC URL in the session config
``spark.hirehouse.jdbc.url``. If neither is set, it falls back to Spark's embedded Derby, which is
only visible to the session's own process. Jobs create their tables under a unique prefix and do
not touch any others.
"""

import logging
import tempfile
from collections.abc import Mapping
from contextlib import suppress
from datetime import datetime
from pathlib import Path
from urllib.parse import urlparse
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirehouse.errors import HirehouseError
from hirehouse.operators import backup_listing, history, pushdown
from hirehouse.operators.ingest import Ingestion
from hirehouse.operators.reports import DEFAULT_YEAR
from hirehouse.plans.backups import BACKUP_TIME
from hirehouse.plans.dataset import Dataset
from hirehouse.plans.load import migrate_extracts
from hirehouse.plans.workspace import Workspace
from hirehouse.schemas import DEPARTMENTS, HIRES, HIRING_SCHEMAS
from hirehouse.sources import scratch
from hirehouse.sources.jdbc import Database, JdbcTable, zones_other_than_utc
from hirehouse.sources.local_rows import create_local_df
from hirehouse.sources.tables import Store, Table

log = logging.getLogger(__name__)

URL_SETTING = "spark.hirehouse.jdbc.url"
ZONE_SETTING = "spark.sql.session.timeZone"
DERBY_LOG_PROPERTY = "derby.stream.error.file"
HIRING_FIELDS = (
    "id bigint, name string, datetime timestamp, department_id bigint, job_id bigint, "
    "department string, job string"
)


def database_append_scan(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Append the stored hires to a new database table, and read it back in parallel."""
    (hires,) = _upload_tables(Dataset(spark, data_dir), database, HIRES)
    return hires.read()


def database_subquery_scan(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Upload the three hiring tables and push the reporting join down to the database."""
    return pushdown.named_hires(
        *_upload_tables(Dataset(spark, data_dir), database, *HIRING_SCHEMAS)
    )


def database_hiring_quarterly(
    spark: SparkSession,
    data_dir: str,
    database: Database | None = None,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Upload the three hiring tables and report a year's hires by quarter, using join pushdown."""
    return pushdown.quarterly(
        *_upload_tables(Dataset(spark, data_dir), database, *HIRING_SCHEMAS), year
    )


def database_departments_above_average(
    spark: SparkSession,
    data_dir: str,
    database: Database | None = None,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Upload hires and departments, and find departments with above-average hiring in ``year``.

    The join is pushed down to the database.
    """
    tables = _upload_tables(Dataset(spark, data_dir), database, HIRES, DEPARTMENTS)
    return pushdown.departments_above_average(*tables, year)


def database_migrate_all_tables(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Load the three extracts into new database tables, and account for every input line."""
    dataset = Dataset(spark, data_dir)
    return migrate_extracts(
        dataset, dataset.schemas(), _get_isolated_database(spark, database)
    )


def database_ingest_batches(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Simulate a crash after ingesting one table, rerun twice, and return all stored rows."""
    dataset, database, token = (
        Dataset(spark, data_dir),
        _get_isolated_database(spark, database),
        uuid4().hex,
    )
    schemas = dataset.schemas()
    requests = dataset.requests()
    with suppress(_SimulatedCrash):
        Ingestion(schemas, _CrashAfterOneTableStore(database)).run(requests, token)
    for _ in range(2):
        Ingestion(schemas, database).run(requests, token)
    stored_tables = {
        name: database.read(name) for name in schemas if database.table(name).exists()
    }
    return _union_tables(
        spark, stored_tables, f"{HIRING_FIELDS}, amount decimal(10,2), sent timestamp"
    )


def database_disaster_recovery(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Restore each table's latest completed backup into an empty database, and return its rows."""
    dataset, database = Dataset(spark, data_dir), _get_isolated_database(
        spark, database
    )
    schemas = dataset.schemas()
    dimensions = dataset.dimensions()
    backups = Workspace(spark).backups(schemas)
    folders = backup_listing.summarise_snapshot_folders(dataset.backup_inventory())
    for name, snapshot_id in backup_listing.get_latest_finished_snapshots(
        folders, schemas
    ).collect():
        if name == HIRES:
            rows = history.rows_of_snapshot(dataset.history(), snapshot_id)
        else:
            rows = dimensions.get(
                name, create_local_df(spark, [], schemas[name].toDDL())
            )
        backups.save(name, snapshot_id, rows)
    report = backups.restore_all(database).filter(F.col("error").isNull())
    restored_tables = {
        name: database.read(name).withColumn("snapshot_id", F.lit(snapshot_id))
        for name, snapshot_id in report.select("table_name", "snapshot_id").collect()
    }
    return _union_tables(spark, restored_tables, f"snapshot_id string, {HIRING_FIELDS}")


def database_backup_restore(
    spark: SparkSession,
    data_dir: str,
    database: Database | None = None,
    at: datetime = BACKUP_TIME,
) -> DataFrame:
    """Back up a database table of hires, roll it back to the oldest snapshot, and return both."""
    dataset = Dataset(spark, data_dir)
    (table,) = _upload_tables(dataset, database, HIRES)
    backups = Workspace(spark).backups([table.name])
    new_snapshot = backups.back_up(table, at)
    snapshots = dataset.history()
    if oldest_id := history.oldest_snapshot_id(snapshots):
        backups.save(
            table.name, oldest_id, history.rows_of_snapshot(snapshots, oldest_id)
        )
        backups.restore(table, oldest_id)
    backup = backups.read(table.name, new_snapshot.snapshot_id)
    return _with_source_column("backup", backup).unionByName(
        _with_source_column("database", table.read())
    )


def default_database(spark: SparkSession) -> Database:
    """Return the configured database, or a new embedded one if Spark runs in a single process.

    An embedded database stores timestamps in the JVM's default time zone, so that is set to UTC.
    The Spark session time zone is unchanged.
    """
    if url := spark.conf.get(URL_SETTING, None):
        return Database(spark, url)
    if not scratch.is_single_process(spark):
        raise HirehouseError(
            f"set {URL_SETTING} to a database that all executors can reach"
        )
    scratch_uri = urlparse(scratch.new_scratch_path(spark))
    folder = (
        scratch_uri.path
        if scratch_uri.scheme in ("", "file")
        else tempfile.mkdtemp(prefix="hirehouse-")
    )
    Path(folder).mkdir(parents=True, exist_ok=True)
    spark._jvm.System.getProperties().putIfAbsent(
        DERBY_LOG_PROPERTY, f"{folder}/derby.log"
    )
    if non_utc_zones := zones_other_than_utc(spark):
        log.warning(
            "moving the JVM from %s to UTC for the embedded database", non_utc_zones[0]
        )
        spark.conf.set(ZONE_SETTING, spark.conf.get(ZONE_SETTING))
        time_zone = spark._jvm.java.util.TimeZone
        time_zone.setDefault(time_zone.getTimeZone("UTC"))
    return Database(spark, f"jdbc:derby:{folder}/hiring;create=true")


class _SimulatedCrash(Exception):
    """Raised to simulate a crash during ingestion."""


class _CrashAfterOneTableStore(Store):
    """A store wrapper that allows one table and simulates a crash when a second is accessed."""

    def __init__(self, store: Store):
        self._store = store
        self._touched: set[str] = set()

    def table(self, name: str) -> Table:
        self._touched.add(name)
        if len(self._touched) > 1:
            raise _SimulatedCrash(name)
        return self._store.table(name)


def _get_isolated_database(spark: SparkSession, database: Database | None) -> Database:
    return (database or default_database(spark)).with_prefix(f"run_{uuid4().hex[:8]}_")


def _upload_tables(
    dataset: Dataset, database: Database | None, *names: str
) -> list[JdbcTable]:
    """Copy tables into new database tables, indexed by id for joins and partitioned reads."""
    tables = list(map(_get_isolated_database(dataset.spark, database).table, names))
    for table in tables:
        table.append(dataset.stored_table(table.name))
        table.create_index("id")
    return tables


def _union_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], fields: str
) -> DataFrame:
    """Union tables with a leading ``table_name`` column, filling missing fields with null."""
    combined = create_local_df(spark, [], f"table_name string, {fields}")
    target_schema = combined.schema[1:]
    for name, rows in tables.items():
        values = [
            rows[f.name] if f.name in rows.columns else F.lit(None)
            for f in target_schema
        ]
        cast_values = (
            value.try_cast(field.dataType)
            for value, field in zip(values, target_schema)
        )
        combined = combined.union(rows.select(F.lit(name), *cast_values))
    return combined


def _with_source_column(source: str, rows: DataFrame) -> DataFrame:
    return rows.select(F.lit(source).alias("source"), "*")
