"""Tests for type casting, date functions, label formatting and schema files."""

from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from hirehouse.errors import UnknownTableError
from hirehouse.functions import convert, utc
from hirehouse.functions.columns import format_percent
from hirehouse.functions.snapshot_ids import format_snapshot_id, snapshot_time
from hirehouse.schemas import HIRE_SCHEMA, read_schema_folder, get_table_schema
from hirehouse.sources.local_rows import create_local_df
from tests.support import at, rows_of

CONVERSION_CASES = {
    "bigint": {
        "7": 7,
        "-7": -7,
        "+007": 7,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
        **dict.fromkeys([str(2**63), " 7", "7 ", "7\n", "7.0", "1e2", "٧", "", None]),
    },
    "int": {"2147483647": 2**31 - 1, "3000000000": None},
    "decimal(10,2)": {
        "2.675": Decimal("2.68"),
        "-0.125": Decimal("-0.13"),
        "1.2E7": Decimal("12000000.00"),
        **dict.fromkeys(["99999999.995", "NaN", "soon"]),
    },
    "date": {"2021-02-03": date(2021, 2, 3), "2021": None},
    "boolean": {"true": True, "maybe": None},
    "array<int>": {"[1, 2]": [1, 2]},
}


def evaluate(spark, column_fn, texts):
    df = create_local_df(spark, zip(texts), "text string")
    return dict(rows_of(df.select("text", column_fn(F.col("text")))))


@pytest.mark.parametrize("kind", CONVERSION_CASES)
def test_casts_string_to_declared_type_or_null(spark, kind):
    expected = CONVERSION_CASES[kind]
    data_type = DataType.fromDDL(kind)
    assert (
        evaluate(spark, lambda col: convert.cast_posted_value(col, data_type), expected)
        == expected
    )


def test_cast_csv_value_accepts_iso_timestamps(spark):
    expected = {
        "2021-02-03": at("2021-02-03"),
        "2021-03-14 02:30:00": at("2021-03-14 02:30:00"),
        "2021-02-03T04:05": at("2021-02-03 04:05:00"),
        "2021-02-03T04:05+01": at("2021-02-03 03:05:00"),
        "2021-02-03T04:05:06.25Z": at("2021-02-03 04:05:06.25"),
        "2021-02-03T04:05:06+0530": at("2021-02-02 22:35:06"),
        "2021-12-31T23:30:00-05:00": at("2022-01-01 04:30:00"),
        **dict.fromkeys(
            ["2021", "2021-2-3", "2021-02-29", "04:05:06", "2021-02-03 ", "now"]
        ),
    }
    data_type = DataType.fromDDL("timestamp")
    assert (
        evaluate(spark, lambda col: convert.cast_csv_value(col, data_type), expected)
        == expected
    )


def test_cast_posted_value_accepts_only_one_timestamp_format(spark):
    invalid_values = [
        "2021-02-03T04:05:06",
        "2021-02-03",
        "2021-02-03 04:05",
        "2021-02-03 24:00:00",
    ]
    expected = {
        "2020-02-29 23:59:59": at("2020-02-29 23:59:59"),
        **dict.fromkeys(invalid_values),
    }
    data_type = DataType.fromDDL("timestamp")
    assert (
        evaluate(spark, lambda col: convert.cast_posted_value(col, data_type), expected)
        == expected
    )


def test_date_functions_use_utc(spark):
    timestamps = [
        at("2021-01-01"),
        at("2021-03-31 23:59:59.999999"),
        at("1969-12-31 23:59:59.5"),
    ]
    timestamps_df = create_local_df(spark, zip(timestamps), "t timestamp")
    actual_df = timestamps_df.select(
        utc.date("t"), utc.quarter("t"), utc.in_year("t", 2021)
    )
    assert rows_of(actual_df) == [
        (ts.date(), (ts.month + 2) // 3, ts.year == 2021) for ts in timestamps
    ]


def test_snapshot_ids_are_utc_timestamps_with_second_precision(spark):
    timestamp = datetime(2021, 3, 4, 7, 6, 7, 999, tzinfo=timezone(timedelta(hours=2)))
    assert format_snapshot_id(timestamp) == "20210304T050607Z"
    expected = {
        "20210304T050607Z": at("2021-03-04 05:06:07"),
        **dict.fromkeys(
            ["20210230T050607Z", "20210304T050607+01", "20210304t050607z", "latest"]
        ),
    }
    assert evaluate(spark, snapshot_time, expected) == expected


def test_format_percent_rounds_half_to_even(spark):
    ratios_df = create_local_df(
        spark, [(1, 16), (3, 16), (3, 2000), (1, 2), (1, 1)], "a bigint, b bigint"
    )
    labels = rows_of(ratios_df.select(format_percent(F.col("a"), F.col("b"))))
    assert labels == [("6.2%",), ("18.8%",), ("0.2%",), ("50.0%",), ("100.0%",)]


def test_read_schema_folder_ignores_misnamed_and_non_struct_files(spark, tmp_path):
    for name in (
        "schema_new hires.json",
        "schema_old.json.bak",
        "Schema_x.json",
        "notes.txt",
    ):
        (tmp_path / name).write_text(HIRE_SCHEMA.json().replace(",", ",\n"))
    (tmp_path / "schema_list.json").write_text("[1]")
    (tmp_path / "schema_scalar.json").write_text('{"type": "long"}')
    schemas = read_schema_folder(spark, str(tmp_path))
    assert schemas == {"new hires": HIRE_SCHEMA}
    with pytest.raises(UnknownTableError):
        get_table_schema(schemas, "old")
