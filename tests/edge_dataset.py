"""A small dataset of edge cases.

All data is synthetic, including the people, the logins and the intentionally malformed CSV and
JSON.
"""

import json
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.types import DecimalType, LongType, StructType, TimestampType

from hirehouse.schemas import HIRING_SCHEMAS
from tests.support import at, body, record

ID = pa.int64()
TEXT = pa.string()
TIME = pa.timestamp("us", "UTC")
HIRE_COLUMN_TYPES = {
    "id": ID,
    "name": TEXT,
    "datetime": TIME,
    "department_id": ID,
    "job_id": ID,
}
LINE_COLUMN_TYPES = {"file_name": TEXT, "line_no": ID, "line": TEXT}
TABLE_COLUMN_TYPES = {
    "hired_employees": HIRE_COLUMN_TYPES,
    "departments": {"id": ID, "department": TEXT},
    "jobs": {"id": ID, "job": TEXT},
    "hires_csv": LINE_COLUMN_TYPES,
    "departments_csv": LINE_COLUMN_TYPES,
    "jobs_csv": LINE_COLUMN_TYPES,
    "ingest_requests": {
        "batch_id": ID,
        "received_at": TIME,
        "sender": TEXT,
        "body": TEXT,
    },
    "table_schemas": {"file_name": TEXT, "file_text": TEXT},
    "hire_snapshots": {"snapshot_id": TEXT} | HIRE_COLUMN_TYPES,
    "backup_files": {"file_path": TEXT, "size_bytes": ID, "modified_at": TIME},
}

OFFER_SCHEMA = (
    StructType()
    .add("id", LongType(), nullable=False)
    .add("amount", DecimalType(10, 2))
    .add("sent", TimestampType())
)
SCHEMAS = {**HIRING_SCHEMAS, "offers": OFFER_SCHEMA}

HIRES = [
    (1, "Ana", at("2021-01-01 00:00:00"), 1, 1),
    (1, "Ana", at("2021-01-01 00:00:00"), 1, 1),
    (2, "Bo", at("2021-03-31 23:59:59.999999"), 1, 1),
    (2, "Bo", at("2021-04-01 00:00:00"), 1, None),
    (3, " bo ", at("2021-04-01 00:00:00"), 1, 2),
    (4, "Zoë", at("2021-12-31 23:59:59"), 1, 2),
    (5, "ZOË", at("2021-12-31 23:59:59"), 2, 3),
    (6, "Zoë", at("2021-12-31 23:59:59"), 2, 99),
    (7, "", at("2021-11-10 09:00:00"), 3, 2),
    (8, "  ", at("2021-11-10 09:00:00"), 5, 1),
    (9, 'a,"b"\n\tc', at("2021-02-12 09:00:00"), 7, 4),
    (10, "x" * 40_000, at("2021-10-12 09:00:00"), 8, 1),
    (11, "NULL", at("2021-06-01 09:00:00"), 99, 1),
    (12, None, at("2020-12-31 23:59:59"), 1, 1),
    (-13, "🌱", at("2022-01-01 00:00:00"), 2, 1),
    (2**63 - 1, "Max", at("1969-12-31 23:59:59.5"), -1, -1),
    (-(2**63), "Min", None, None, 1),
    (None, "Nobody", at("2020-12-05 12:00:00"), 1, 2),
    (None, "Nobody", at("2020-12-05 12:00:00"), 1, 2),
    (None, "Nobody", at("2020-12-04 12:00:00"), 2, 2),
    (None, None, None, None, None),
    *(
        (100 + n // 2, f"Intake {n // 2}", at("2018-05-05 08:00:00"), 1, 1)
        for n in range(6)
    ),
    (200, "Early", at("2018-05-05 08:00:00"), 2, 2),
]
DEPARTMENTS = [
    (1, "Sales"),
    (2, "Legal"),
    (2, "Legal"),
    (3, "Support"),
    (3, "R.&D. `lab`"),
    (4, "Training"),
    (5, "Sales"),
    (7, None),
    (8, "sales "),
    (None, "Nowhere"),
]
JOBS = [
    (1, "Analyst"),
    (2, "Engineer"),
    (3, "Élève"),
    (3, "Zoologist"),
    (4, None),
    (None, None),
]

HIRE_FILES = {
    "b 1+1%.csv": [
        "id,name,datetime,department_id,job_id",
        "1,Ana,2021-01-01T00:00:00Z,1,1",
        "2,,2021-02-03T04:05:06Z,1,1",
        "3,c,nope,1,1",
        "4,d,2021-02-03 04:05:06,x,1",
        "5,e,2021-02-03 04:05:06,1",
        "6,f,2021-02-03 04:05:06,1,1,extra",
        "7,g,2021,1,1",
        "7,g, 2021-02-03,1,1",
        "7,g,2021-02-30,1,1",
        "8, ,2021-02-03,1,1",
        '9,"",2021-02-03,1,1',
        '10,"x, \\"y\\"",2021-12-31T23:30:00-05:00,1,1',
        "\t",
    ],
    "a.csv": [
        "",
        "20,NULL,2021-02-03T04:05:06.123456Z,2,2",
        " 21,h,2021-02-03,1,1",
        "22.0,i",
    ],
    "[c].csv": [
        "99999999999999999999,j,2021-02-03,1,1",
        "4,Zoë,2021-12-31T23:59:59Z,1,2",
    ],
    "0-blank.csv": ["", "   "],
}
DEPARTMENT_FILES = {
    "d.csv": ["id,department", "1,Sales", "1,Sales", '2,"Legal, East",x', "3,", ""]
}
JOB_FILES = {"j.csv": ["1,Analyst ", "No2,Engineer", "2,Engineer", "3"]}

REQUEST_BODIES = [
    body(record(1), record(300, department_id=50, job_id=60)),
    body(
        {"id": 50, "department": "New"},
        {"id": "1", "department": None},
        table="departments",
    ),
    body(record(301, department_id=50), record("302", name=7, extra={"a": [1]})),
    body(record(1), record(300, department_id=50, job_id=60)),
    body(
        record(1, name="Corrected"), record(1, name=None), record(None), record(2**63)
    ),
    body(
        record(303, job_id=1.5),
        record(304, datetime="2021-02-03T04:05:06Z", job_id=[1]),
    ),
    body(
        record(305, department_id=3),
        record(306, datetime="2021-02-30 00:00:00", job_id=""),
    ),
    body(
        record(307), record(308, without="name", Name="x"), record(309, datetime=None)
    ),
    body(record(310), record(311, datetime=None)),
    body(
        record(312),
        7,
        "end",
        [record(313)],
        json.dumps(record(314)),
        record(315, name=None),
    ),
    body(*map(record, range(1000, 2001))),
    body(),
    body(record(316), table="Hired_Employees"),
    body({"id": 1}, table="interviews"),
    body(record(317), table=5),
    body({"id": 50, "department": "Renamed"}, table="departments"),
    body(
        {"id": 1, "amount": 0.125},
        {"id": None, "amount": "-2.675"},
        {"id": 3},
        table="offers",
    ),
    body(
        {"id": 4, "amount": 99999999.995, "sent": "2021-02-03 04:05:06"}, table="offers"
    ),
    body({"id": 5, "Amount": 1, "amount": "soon", "sent": None}, table="offers"),
    body({"amount": 1}, table="offers"),
    body(record(318))[:-2],
    body(record(319)) + "]}",
    json.dumps({"table": "hired_employees", "rows": record(320)}),
    json.dumps([record(321)]),
    "",
    None,
]
FIRST_BATCH_ID = 2**40
# Offsets from the first request, covering ties, a gap of exactly 30 minutes and late arrivals.
REQUEST_OFFSET_MINUTES = (0, 30, 30, 61, 0, -9000, 500_000)

SNAPSHOTS = {
    "20210701T000000Z": HIRES[:8] + HIRES[17:],
    "20220101T020000Z": HIRES[1:3] + HIRES[5:19] + [(4, "Zoe", None, 1, 2)],
    "20220401T000000Z": HIRES[1:3] + HIRES[5:19] + [(4, "Zoe", None, 1, 2)],
    "20221001T000000Z": HIRES[:12]
    + HIRES[:1]
    + [(12, "Named", at("2020-12-31 23:59:59"), 2, 1)],
    "by_hand": HIRES[:3],
}
BACKUP_PATHS = [
    *(
        f"backups/jobs/20220{m}{d:02d}T010000Z/_SUCCESS"
        for m in (1, 2, 3)
        for d in (1, 9, 17, 25)
    ),
    "backups/jobs/20220101T010000Z/part-0.avro",
    "backups/jobs/20220101T010000Z/.part-0.avro.crc",
    "backups/jobs/20220131T010000Z/_temporary/0/part-0.avro",
    "backups/jobs/20220131T010000Z/_temporary/_SUCCESS",
    "backups/jobs/20220401T010000Z/part-0.avro",
    "backups/jobs/20221301T010000Z/_SUCCESS",
    "backups/jobs/before_cleanup/_SUCCESS",
    "backups/jobs/checklist.txt",
    "backups/hired_employees/20220330T000000Z/_SUCCESS",
    "backups/hired_employees/20220401T000000Z/_SUCCESS",
    "backups/hired_employees/20220401T003000Z/_SUCCESS",
    "backups/hired_employees/20220402T000000Z/part-0.avro",
    "backups/hired_employees/20220601T000000Z/_SUCCESS",
    "backups/interviews/20220101T010000Z/_SUCCESS",
    "Backups/departments/20230101T010000Z/_SUCCESS",
    "backups/notes.txt",
]


def build_edge_case_tables():
    def to_line_rows(files):
        return [
            (name, line_no, line)
            for name, lines in files.items()
            for line_no, line in enumerate(lines, 1)
        ]

    def get_received_at(index):
        return at("2022-04-01") + timedelta(
            minutes=REQUEST_OFFSET_MINUTES[index % len(REQUEST_OFFSET_MINUTES)]
        )

    return {
        "hired_employees": HIRES,
        "departments": DEPARTMENTS,
        "jobs": JOBS,
        "hires_csv": to_line_rows(HIRE_FILES)[::-1],
        "departments_csv": to_line_rows(DEPARTMENT_FILES),
        "jobs_csv": to_line_rows(JOB_FILES),
        "ingest_requests": [
            (
                FIRST_BATCH_ID + i,
                get_received_at(i),
                "ana" if i < 20 else "Ana",
                request_body,
            )
            for i, request_body in enumerate(REQUEST_BODIES)
        ],
        "table_schemas": [
            *(
                (f"schema_{name}.json", schema.json())
                for name, schema in SCHEMAS.items()
            ),
            ("schema_interviews.json.bak", OFFER_SCHEMA.json()),
            ("schema_draft.json", "to do"),
        ],
        "hire_snapshots": [
            (snapshot_id, *row)
            for snapshot_id, rows in SNAPSHOTS.items()
            for row in rows
        ],
        "backup_files": [(path, len(path), at("2022-01-01")) for path in BACKUP_PATHS],
    }


def build_empty_tables():
    """Return every table empty except ``table_schemas``, which keeps the schema definitions."""
    return {
        name: rows if name == "table_schemas" else []
        for name, rows in build_edge_case_tables().items()
    }


def write_dataset(output_dir, tables, mixed_with=None):
    """Write the tables as Parquet files and return the directory path.

    If ``mixed_with`` is set, union each table except ``table_schemas`` with the table of the same
    name in that dataset.
    """
    for name, rows in tables.items():
        records = [
            dict(zip(TABLE_COLUMN_TYPES[name], row, strict=True)) for row in rows
        ]
        table = pa.Table.from_pylist(records, pa.schema(TABLE_COLUMN_TYPES[name]))
        if mixed_with and name != "table_schemas":
            table = pa.concat_tables(
                [table, pq.read_table(f"{mixed_with}/{name}.parquet")]
            )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
