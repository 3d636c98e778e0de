"""Tests for loading CSV extracts. The malformed lines are synthetic."""

import json
from collections import Counter

import pytest

from hirehouse.operators import repack, validate
from hirehouse.schemas import HIRE_SCHEMA, HIRING_SCHEMAS
from tests.edge_dataset import HIRE_FILES
from tests.support import (
    at,
    collect_row_counts,
    make_lines_df,
    make_requests_df,
    rows_of,
)

DIRTY_LINES = HIRE_FILES["b 1+1%.csv"]
COMPLETE_ROWS = [
    (1, "Ana", at("2021-01-01"), 1, 1),
    (6, "f", at("2021-02-03 04:05:06"), 1, 1),
    (8, " ", at("2021-02-03"), 1, 1),
    (10, 'x, "y"', at("2022-01-01 04:30:00"), 1, 1),
]
JOB_SCHEMA = HIRING_SCHEMAS["jobs"]


def test_repacked_bodies_span_slices_and_round_trip_through_ingestion(spark, tmp_path):
    batches_df = repack.repack_as_bodies(
        make_lines_df(spark, DIRTY_LINES * 4),
        "hired_employees",
        HIRE_SCHEMA,
        batch_size=5,
        lines_per_slice=7,
    )
    written_batches = (
        repack.write_bodies(batches_df, str(tmp_path / "bodies"))
        .orderBy("batch_no")
        .collect()
    )
    assert [batch.records for batch in written_batches] == [5, 5, 5, 1]
    ids = [
        record["id"]
        for batch in written_batches
        for record in json.loads(batch.body)["rows"]
    ]
    assert ids == [row[0] for row in COMPLETE_ROWS * 4]
    bodies = [
        line.value for line in spark.read.text(str(tmp_path / "bodies")).collect()
    ]
    assert collect_row_counts(
        validate.extract_accepted_hires(make_requests_df(spark, bodies))
    ) == Counter(COMPLETE_ROWS * 4)
