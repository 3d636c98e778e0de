"""Readers for the tables in a dataset folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from hirehouse.errors import UnknownTableError
from hirehouse.operators.skew import repartition_small_scan
from hirehouse.schemas import (
    DEPARTMENTS,
    HIRE_SCHEMA,
    HIRES,
    HIRING_SCHEMAS,
    JOBS,
    Schemas,
    parse_schema_files,
)
from hirehouse.sources.requests import REQUEST_DDL

CSV_TABLE_NAMES = {HIRES: "hires_csv", DEPARTMENTS: "departments_csv", JOBS: "jobs_csv"}

# Explicit schemas avoid a schema inference job per table and exclude unexpected columns.
TABLE_SCHEMAS = {
    **HIRING_SCHEMAS,
    **dict.fromkeys(
        CSV_TABLE_NAMES.values(), "file_name string, line_no bigint, line string"
    ),
    "ingest_requests": REQUEST_DDL,
    "table_schemas": "file_name string, file_text string",
    "hire_snapshots": StructType(
        [StructField("snapshot_id", StringType()), *HIRE_SCHEMA]
    ),
    "backup_files": "file_path string, size_bytes bigint, modified_at timestamp",
}


@dataclass(frozen=True)
class Dataset:
    """An export of a hiring service: its stored tables, their source data and their backups."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        """Read a table from the dataset folder by name."""
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def hires(self) -> DataFrame:
        """``[id, name, datetime, department_id, job_id]``."""
        return self.read(HIRES)

    def departments(self) -> DataFrame:
        """``[id, department]``."""
        return self.read(DEPARTMENTS)

    def jobs(self) -> DataFrame:
        """Read the jobs table: ``[id, job]``."""
        return self.read(JOBS)

    def star(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return hires, departments and jobs, in the order the reports expect."""
        return self.hires(), self.departments(), self.jobs()

    def dimensions(self) -> dict[str, DataFrame]:
        """Return departments and jobs, keyed by table name."""
        return {DEPARTMENTS: self.departments(), JOBS: self.jobs()}

    def stored_table(self, name: str) -> DataFrame:
        """Read hires, departments or jobs. Raise for any other table, even if it is declared."""
        if name not in HIRING_SCHEMAS:
            raise UnknownTableError(f"table {name!r} does not exist")
        return self.read(name)

    def stored_tables(self) -> dict[str, DataFrame]:
        """Return hires, departments and jobs, keyed by table name."""
        return {name: self.read(name) for name in HIRING_SCHEMAS}

    def extract_lines(self, table: str) -> DataFrame:
        """Read a table's CSV extract as ``[file_name, line_no, line]``."""
        return self.read(CSV_TABLE_NAMES[table])

    def hire_lines(self) -> DataFrame:
        """Read the lines of the hires extract, repartitioned for parallel parsing."""
        return repartition_small_scan(self.extract_lines(HIRES), "file_name", "line_no")

    def request_log(self) -> DataFrame:
        """Read ``[batch_id, received_at, sender, body]`` for every posted batch."""
        return self.read("ingest_requests")

    def requests(self) -> DataFrame:
        """Read the request log, repartitioned for parallel parsing."""
        return repartition_small_scan(self.request_log(), "batch_id")

    def schemas(self) -> Schemas:
        """Return the table schemas declared in the schema files."""
        return parse_schema_files(self.read("table_schemas"))

    def history(self) -> DataFrame:
        """Read all full snapshots of the hires table, with a leading ``snapshot_id`` column."""
        return self.read("hire_snapshots")

    def backup_inventory(self) -> DataFrame:
        """Read ``[file_path, size_bytes, modified_at]`` for every file in the backup store."""
        return self.read("backup_files")
