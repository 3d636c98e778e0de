"""Table schema definitions.

Each ``schema_<table>.json`` file declares a table as a Spark ``StructType``. Loading, ingestion and
backup are all driven by these definitions, so adding a file adds a table.
"""

import json
import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from hirehouse.errors import UnknownTableError
from hirehouse.sources.files import source_file_name

log = logging.getLogger(__name__)

Schemas = Mapping[str, StructType]

SCHEMA_FILE_PATTERN = r"\Aschema_([^/]+)\.json\z"

HIRES = "hired_employees"
DEPARTMENTS = "departments"
JOBS = "jobs"

# Maps each foreign key of the hires table to the dimension it references.
HIRE_FOREIGN_KEYS = {"department_id": DEPARTMENTS, "job_id": JOBS}


def _build_non_nullable_schema(**field_types: DataType) -> StructType:
    return StructType(
        [
            StructField(name, dtype, nullable=False)
            for name, dtype in field_types.items()
        ]
    )


HIRE_SCHEMA = _build_non_nullable_schema(
    id=LongType(),
    name=StringType(),
    datetime=TimestampType(),
    department_id=LongType(),
    job_id=LongType(),
)
HIRING_SCHEMAS: Schemas = {
    HIRES: HIRE_SCHEMA,
    DEPARTMENTS: _build_non_nullable_schema(id=LongType(), department=StringType()),
    JOBS: _build_non_nullable_schema(id=LongType(), job=StringType()),
}


def parse_schema_files(files_df: DataFrame) -> dict[str, StructType]:
    """Parse ``[file_name, file_text]`` rows into schemas, sorted by table name."""
    table_name_col = F.regexp_extract("file_name", SCHEMA_FILE_PATTERN, 1)
    schemas = {}
    for table_name, text in sorted(
        files_df.filter(table_name_col != "")
        .select(table_name_col, "file_text")
        .collect()
    ):
        try:
            schemas[table_name] = _parse_struct(text)
        except (ValueError, KeyError, TypeError, AttributeError) as error:
            log.warning("schema_%s.json declares no table: %r", table_name, error)
    return schemas


def read_schema_folder(spark: SparkSession, schema_dir: str) -> dict[str, StructType]:
    """Load the schemas defined in a directory, sorted by table name."""
    files_df = spark.read.text(
        schema_dir, wholetext=True, pathGlobFilter="schema_*.json"
    )
    return parse_schema_files(
        files_df.select(
            source_file_name().alias("file_name"), F.col("value").alias("file_text")
        )
    )


def get_table_schema(schemas: Schemas, table_name: str) -> StructType:
    """Return a table's schema, or raise ``UnknownTableError`` if the table is not declared."""
    if table_name not in schemas:
        raise UnknownTableError(f"table {table_name!r} is not one of {sorted(schemas)}")
    return schemas[table_name]


def get_required_fields(schema: StructType) -> list[StructField]:
    """Return the schema's non-nullable fields."""
    return [field for field in schema if not field.nullable]


def _parse_struct(schema_json: str) -> StructType:
    schema_dict = json.loads(schema_json)
    if schema_dict["type"] != "struct":
        raise ValueError("the top-level type is not a struct")
    return StructType.fromJson(schema_dict)
