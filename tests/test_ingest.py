"""Tests for validating and ingesting posted batches. The malformed request bodies are synthetic."""

import json
from collections import Counter
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.types import StructType

from hirehouse.operators import request_audits, validate
from tests.edge_dataset import SCHEMAS
from tests.support import (
    collect_row_counts,
    body,
    record,
    make_requests_df,
    rows_of,
)

VALID_BODY = body(record())
# Each case is (request body, expected status, expected status in strict mode).
VALIDATION_CASES = [
    (VALID_BODY, "success", "success"),
    (f"\n {VALID_BODY} \n".replace("table", "\\u0074able"), "success", "success"),
    (body(record("7", name="", unknown={"id": None})), "success", "success"),
    (
        VALID_BODY.replace('"id"', f'"deep": {"[" * 50_000}{"]" * 50_000}, "id"'),
        "success",
        "success",
    ),
    (body(record(10**1100)), "success", "invalid_value"),
    (body(record(), table="5"), "unknown_table", "unknown_table"),
    (body(*[record()] * 1000), "success", "success"),
    (body(record(), record(name=None)), "success", "null_value"),
    (body(record(datetime="2021-02-03T04:05:06Z")), "success", "invalid_value"),
    (body(record(job_id=1.0), record(2**63)), "success", "invalid_value"),
    (body(record(job_id="x"), record(datetime=None)), "null_value", "null_value"),
    (
        body(record(datetime=None), record(without="id", Id=1)),
        "missing_field",
        "missing_field",
    ),
    (body({}), "missing_field", "missing_field"),
    (VALID_BODY.replace('"id"', '"datetime": null, "id"'), "success", "success"),
    (
        VALID_BODY.replace('"job_id"', '"datetime": null, "job_id"'),
        "null_value",
        "null_value",
    ),
    (body(), "batch_size", "batch_size"),
    (body(*[{}] * 1001), "batch_size", "batch_size"),
    (body(table="hired_employees "), "unknown_table", "unknown_table"),
    *(
        (text, "malformed_body", "malformed_body")
        for text in (
            None,
            "",
            "null",
            VALID_BODY[:-1],
            VALID_BODY + " x",
            VALID_BODY + "]}",
            VALID_BODY + '],"x":[1',
            VALID_BODY + '],"closed":true} junk',
            '],"documents":[' + VALID_BODY,
            '{}],"documents":[{},' + VALID_BODY,
            VALID_BODY.replace(": 1,", ": 01.5,"),
            VALID_BODY.replace(": 1,", ": 1.,"),
            VALID_BODY.replace('"id"', "1.5"),
            *(body(record(), table=name) for name in (5, 5.5, True, {})),
            f"{VALID_BODY},{VALID_BODY}",
            f"[{VALID_BODY}]",
            VALID_BODY.replace('"', "'"),
            body(record(job_id=float("nan"))),
            body(record(), None),
            body(json.dumps(record())),
            body(record(), table=["hired_employees"]),
            '{"table": "jobs"}',
        )
    ),
]


@pytest.mark.parametrize("strict", [False, True])
def test_validate_batches_assigns_first_matching_status(spark, strict):
    requests_df = make_requests_df(spark, [case[0] for case in VALIDATION_CASES])
    validated_df = validate.validate_batches(requests_df, SCHEMAS, strict).select(
        "body", "status"
    )
    assert dict(rows_of(validated_df)) == {
        case[0]: case[2 if strict else 1] for case in VALIDATION_CASES
    }


FINITE_FLOATS = st.floats(allow_nan=False, allow_infinity=False)
JSON_VALUES = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(-(2**64), 2**64),
    st.integers().map(str),
    st.text('ab"\\é🌱 ,{}[]\n'),
    FINITE_FLOATS,
    FINITE_FLOATS.map(lambda number: f'"{number}, {number}]'),
    st.lists(st.integers() | FINITE_FLOATS, max_size=2),
)
JOB_RECORDS = st.dictionaries(
    st.sampled_from(["id", "job", "Job"]), JSON_VALUES, min_size=2
)


@settings(
    max_examples=5,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(st.lists(JOB_RECORDS, min_size=1, max_size=3), min_size=30, max_size=40)
)
def test_accepted_records_match_python_reference(spark, batches):
    def parse_id(value):
        is_integer = not isinstance(value, bool) and str(value).lstrip("-").isdecimal()
        return int(value) if is_integer and -(2**63) <= int(value) < 2**63 else None

    def to_string(value):
        return (
            value
            if isinstance(value, str | None)
            else json.dumps(value, separators=",:")
        )

    accepted = [
        batch for batch in batches if all({"id", "job"} <= set(job) for job in batch)
    ]
    expected = [
        (parse_id(job["id"]), to_string(job["job"]))
        for batch in accepted
        for job in batch
    ]
    requests_df = make_requests_df(
        spark, [body(*batch, table="jobs") for batch in batches]
    )
    actual_df = validate.extract_accepted_records(
        requests_df, "jobs", SCHEMAS["jobs"]
    ).select("record.*")
    assert collect_row_counts(actual_df) == Counter(expected)


JSON_FRAGMENTS = st.lists(
    st.sampled_from([*'[]{},:" \n1', '"documents"', '"x"', "{}", "1.5"]), max_size=4
)


@settings(
    max_examples=3,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(st.tuples(JSON_FRAGMENTS, JSON_FRAGMENTS), min_size=200, max_size=300))
def test_leading_and_trailing_text_validation_matches_python_json_parser(
    spark, affixes
):
    def parses_to_valid_body(text):
        try:
            return json.loads(text) == json.loads(VALID_BODY)
        except ValueError:
            return False

    bodies = ["".join([*prefix, VALID_BODY, *suffix]) for prefix, suffix in affixes]
    validated_df = validate.validate_batches(make_requests_df(spark, bodies), SCHEMAS)
    actual = rows_of(validated_df.select("body", validate.is_accepted()))
    assert dict(actual) == {text: parses_to_valid_body(text) for text in bodies}


def test_numeric_literals_preserve_format_and_precision(spark):
    def parse_literals(table, field, literals):
        records = ", ".join(
            f'{{"id": {"9" * 1100}, "{field}": {literal}}}' for literal in literals
        )
        requests_df = make_requests_df(
            spark, [f'{{"table": "{table}", "rows": [{records}]}}']
        )
        accepted_df = validate.extract_accepted_records(
            requests_df, table, SCHEMAS[table]
        )
        return rows_of(accepted_df.select("record.id", f"record.{field}"))

    job_names = [
        "1.50",
        "1.5",
        "12345678.5",
        "0.0001",
        "1e400",
        "-0",
        '[1.10,{"a":2E+3},"4.0"]',
    ]
    assert parse_literals("jobs", "job", job_names) == [
        (None, name) for name in job_names
    ]
    amounts = parse_literals(
        "offers", "amount", ["1.00499999999999999999", "99999999.99499999999"]
    )
    assert amounts == [(None, Decimal("1.00")), (None, Decimal("99999999.99"))]


def test_schema_drift_audit_distinguishes_json_types(spark):
    entries = (
        '"a": "7", "b": 1.0, "c": 1e2, "d": '
        + "9" * 50
        + ', "e": "[1]", "id": 1, "id": true'
    )
    texts = [entries, '"q\\" r": "\\"", "f": {"g": []}, "a": null']
    requests_df = make_requests_df(
        spark, [f'{{"table": "jobs", "rows": [{{{text}}}]}}' for text in texts]
    )
    drift_df = request_audits.audit_schema_drift(requests_df, SCHEMAS).select(
        "field", "json_kind", "declared"
    )
    assert sorted(rows_of(drift_df)) == [
        ("a", "null", False),
        ("a", "string", False),
        ("b", "fraction", False),
        ("c", "fraction", False),
        ("d", "integer", False),
        ("e", "string", False),
        ("f", "object", False),
        ("id", "boolean", True),
        ('q" r', "string", False),
    ]


def test_schema_drift_audit_handles_very_wide_records(spark):
    entries = ", ".join(f'"k{i}": 1' for i in range(60_000))
    request_body = f'{{"table": "jobs", "rows": [{{{entries}}}, {{{entries}, "k7": {"1" * 1100}.5}}]}}'
    drift_df = request_audits.audit_schema_drift(
        make_requests_df(spark, [request_body]), SCHEMAS
    )
    assert dict(rows_of(drift_df.groupBy("json_kind").sum("records"))) == {
        "integer": 119_999,
        "fraction": 1,
    }
