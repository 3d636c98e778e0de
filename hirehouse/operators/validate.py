"""Validate ingest batches against the declared schemas.

A request is a row ``[batch_id, received_at, sender, body]`` whose body holds a table name and a
list of records. Each batch is accepted or rejected as a whole. All its records are in one row, so
every rule is a row-level expression: validation needs no shuffle and also works on streams.
"""

from collections.abc import Callable, Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from hirehouse.functions import bodies
from hirehouse.functions.columns import built_once, evaluate_once
from hirehouse.functions.convert import cast_posted_value
from hirehouse.schemas import HIRE_SCHEMA, HIRES, Schemas, get_required_fields

MAX_BATCH_RECORDS = 1000

SUCCESS = "success"
# Rejection reasons, in order of precedence.
MALFORMED_BODY = "malformed_body"
UNKNOWN_TABLE = "unknown_table"
BATCH_SIZE = "batch_size"
MISSING_FIELD = "missing_field"
NULL_VALUE = "null_value"
INVALID_VALUE = "invalid_value"
FIELD_ERRORS = (MISSING_FIELD, NULL_VALUE, INVALID_VALUE)
VIOLATIONS_TYPE = (
    "array<struct<row_no: int, field: string, reason: string, payload: string>>"
)


def validate_batches(
    requests: DataFrame,
    schemas: Schemas,
    strict: bool = False,
    max_records: int = MAX_BATCH_RECORDS,
) -> DataFrame:
    """Add ``table_name``, ``status``, ``bad_records`` and ``ingested`` to requests.

    The status is ``success``, or the first of these that applies:

    - ``malformed_body``: not a JSON object with a string ``table`` and an array ``rows`` of objects
    - ``unknown_table``: the table is not declared
    - ``batch_size``: no records, or more than ``max_records``
    - ``missing_field``: a record lacks the key of a non-nullable field
    - ``null_value``: a non-nullable timestamp is JSON null; if ``strict``, any non-nullable field
    - ``invalid_value``, only if ``strict``: the value of a non-nullable field cannot be cast

    ``bad_records`` counts the records that have one of the last three errors. The columns
    ``records`` and ``keys`` hold the parsed body for ``converted_records`` and ``violations``.
    """
    steps = _parsing_steps(schemas, max_records) + _validation_steps(schemas, strict)
    return _apply_column_steps(steps, requests)


def revalidate_strict(accepted: DataFrame, schemas: Schemas) -> DataFrame:
    """Revalidate accepted batches in strict mode without parsing them again."""
    parsed = accepted.drop("status", "bad_records", "ingested")
    well_formed = parsed.withColumn("envelope_fault", F.lit(None).cast("string"))
    return _apply_column_steps(_validation_steps(schemas, True), well_formed)


def is_accepted() -> Column:
    """Return a predicate that is true for batches that passed validation."""
    return F.col("status") == SUCCESS


def with_row_numbers(
    batches: DataFrame, array_col: Column | str, alias: str
) -> DataFrame:
    """Explode an array into the column ``alias``, with its 1-based position as ``row_no``."""
    exploded = batches.select("*", F.posexplode(array_col).alias("row_no", alias))
    return exploded.withColumn("row_no", F.col("row_no") + 1)


@built_once
def converted_record(schema: StructType) -> Column:
    """Cast the raw record in ``posted`` to a struct with the schema's field order and types.

    Undeclared keys are dropped. Missing keys and values that cannot be cast become null.
    """
    return _cast_to_schema(F.col("posted"), schema)


@built_once
def converted_records(table: str, schema: StructType) -> Column:
    """Cast a validated batch's records to the schema; null unless accepted for ``table``."""
    converted = F.transform("records", lambda record: _cast_to_schema(record, schema))
    return F.when(is_accepted() & (F.col("table_name") == table), converted)


def extract_accepted_records(
    requests: DataFrame, table: str, schema: StructType
) -> DataFrame:
    """Return one row per record in the batches accepted for ``table``.

    Each row has its batch's columns plus ``row_no``, ``posted`` (raw) and ``record`` (typed).
    """
    accepted = validate_batches(requests, {table: schema}).filter(is_accepted())
    records = with_row_numbers(accepted, "records", "posted").drop(
        "body", "records", "keys"
    )
    return records.withColumn("record", converted_record(schema))


def extract_accepted_hires(requests: DataFrame) -> DataFrame:
    """Return the accepted hire records as rows of the hires table."""
    return extract_accepted_records(requests, HIRES, HIRE_SCHEMA).select("record.*")


@built_once
def violations(schemas: Schemas, strict: bool) -> Column:
    """Return all of a validated batch's violations as ``row_no, field, reason, payload`` structs.

    A batch-level error produces one entry with only the reason set. Otherwise there is one entry
    per record and invalid field, with the record's JSON as payload. Null for an accepted batch.
    """

    def get_record_violations(entry: Column, index: Column) -> Column:
        record = entry["posted"]
        errors = _dispatch_by_table(
            schemas, lambda s: _get_field_errors(record, index, s, strict)
        )
        return F.transform(
            F.array_compact(
                errors.cast("array<struct<field: string, reason: string>>")
            ),
            lambda error: F.struct(
                index + 1, error["field"], error["reason"], entry["json"]
            ),
        )

    status, null = F.col("status"), F.lit(None)
    payloads = bodies.extract_record_json(F.col("body"))
    entries = F.arrays_zip(F.col("records").alias("posted"), payloads.alias("json"))
    return F.when(
        status.isin(list(FIELD_ERRORS)),
        F.flatten(F.transform(entries, get_record_violations)).cast(VIOLATIONS_TYPE),
    ).when(
        status != SUCCESS,
        F.array(F.struct(null, null, status, null)).cast(VIOLATIONS_TYPE),
    )


def _apply_column_steps(steps: list[list[Column]], batches: DataFrame) -> DataFrame:
    """Add column groups in dependency order, then drop the intermediate columns."""
    for columns in steps:
        batches = batches.select("*", *columns)
    return batches.drop("parsed", "envelope_fault", "faults")


@built_once
def _parsing_steps(schemas: Schemas, max_records: int) -> list[list[Column]]:
    body = F.col("body")
    table = F.col("table_name")
    records = F.col("records")
    declared_keys = {name for schema in schemas.values() for name in schema.names}
    # Keys are only needed when a required value is null, to tell a missing key from a JSON null.
    has_nulls = _dispatch_by_table(
        schemas, lambda schema: F.exists(records, _has_missing_required_field(schema))
    )
    keys = F.when(
        has_nulls.cast("boolean"), bodies.extract_record_keys(body)
    ).otherwise(F.array())
    is_parsed = table.isNotNull() & records.isNotNull() & F.col("keys").isNotNull()
    envelope_error = (
        F.when(~(is_parsed & F.forall(records, F.isnotnull)), MALFORMED_BODY)
        .when(~table.isin(list(schemas)), UNKNOWN_TABLE)
        .when(~F.size(records).between(1, max_records), BATCH_SIZE)
    )
    parsed = F.col("parsed")
    return [
        [evaluate_once(bodies.parse(body, declared_keys)).alias("parsed")],
        [
            bodies.table_name(body, parsed).alias("table_name"),
            parsed["rows"].alias("records"),
        ],
        [keys.alias("keys")],
        [envelope_error.alias("envelope_fault")],
    ]


@built_once
def _validation_steps(schemas: Schemas, strict: bool) -> list[list[Column]]:
    records = F.col("records")
    ranks = _dispatch_by_table(
        schemas,
        lambda schema: F.transform(records, _build_error_ranker(schema, strict)),
    )
    error_ranks = F.when(
        F.isnull("envelope_fault"), F.array_compact(ranks.cast("array<int>"))
    )
    field_error = F.get(F.lit(list(FIELD_ERRORS)), F.array_min("faults"))
    return [
        [evaluate_once(error_ranks).alias("faults")],
        [F.coalesce("envelope_fault", field_error, F.lit(SUCCESS)).alias("status")],
        [
            F.zeroifnull(F.array_size("faults")).cast("long").alias("bad_records"),
            F.when(is_accepted(), F.size(records))
            .otherwise(0)
            .cast("long")
            .alias("ingested"),
        ],
    ]


def _cast_to_schema(record: Column, schema: StructType) -> Column:
    return F.struct(
        *(
            cast_posted_value(
                bodies.get_record_value(record, f.name), f.dataType
            ).alias(f.name)
            for f in schema
        )
    )


def _build_field_checks(
    record: Column, index: Column, field: StructField, strict: bool
) -> dict[str, Column]:
    """Return a required field's failure conditions for the record at ``index``, by precedence."""
    value = bodies.get_record_value(record, field.name)
    checks = {
        MISSING_FIELD: F.isnull(value)
        & ~F.array_contains(F.get("keys", index), field.name)
    }
    if strict or isinstance(field.dataType, TimestampType):
        checks[NULL_VALUE] = F.isnull(value)
    if strict:
        checks[INVALID_VALUE] = F.isnull(cast_posted_value(value, field.dataType))
    return checks


def _has_missing_required_field(schema: StructType) -> Callable[[Column], Column]:
    """Build a predicate that checks a record for missing or null required fields."""

    def has_missing_value(record: Column) -> Column:
        values = (
            bodies.get_record_value(record, field.name)
            for field in get_required_fields(schema)
        )
        return reduce(or_, map(F.isnull, values), F.lit(False))

    return has_missing_value


def _build_error_ranker(
    schema: StructType, strict: bool
) -> Callable[[Column, Column], Column]:
    """Build a function that ranks a record by its highest-precedence error.

    The rank is the error's index in ``FIELD_ERRORS``, or null for a valid record.
    """

    def get_error_rank(record: Column, index: Column) -> Column:
        field_checks = [
            _build_field_checks(record, index, field, strict)
            for field in get_required_fields(schema)
        ]
        return _coalesce_cases(
            F.when(checks[reason], rank)
            for rank, reason in enumerate(FIELD_ERRORS)
            for checks in field_checks
            if reason in checks
        )

    return get_error_rank


def _get_field_errors(
    record: Column, index: Column, schema: StructType, strict: bool
) -> Column:
    """Return an array of each required field's name and first error, with null for valid fields."""
    errors = (
        _coalesce_cases(
            F.when(failed, F.struct(F.lit(field.name), F.lit(reason)))
            for reason, failed in _build_field_checks(
                record, index, field, strict
            ).items()
        )
        for field in get_required_fields(schema)
    )
    return F.array(*errors)


def _dispatch_by_table(
    schemas: Schemas, build_expr: Callable[[StructType], Column]
) -> Column:
    table = F.col("table_name")
    return _coalesce_cases(
        F.when(table == name, build_expr(schema)) for name, schema in schemas.items()
    )


def _coalesce_cases(cases: Iterable[Column]) -> Column:
    return F.coalesce(*cases, F.lit(None))
