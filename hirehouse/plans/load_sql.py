"""DuckDB SQL equivalents of the jobs in ``plans.load``, using their default arguments."""

from hirehouse.plans.shared_sql import (
    EXTRACTED_HIRES,
    HIRE_COLUMNS,
    parse_id_sql,
    build_csv_fields_subquery,
    build_enriched_hires_cte,
)

EXTRACTED_DIMENSIONS = f"""
department_lines AS (
    SELECT {parse_id_sql("f[1]")} AS id, f[2] AS department FROM {build_csv_fields_subquery("departments_csv")}
),
job_lines AS (SELECT {parse_id_sql("f[1]")} AS id, f[2] AS job FROM {build_csv_fields_subquery("jobs_csv")}),
extracted_departments AS (FROM department_lines WHERE id IS NOT NULL AND department IS NOT NULL),
extracted_jobs AS (FROM job_lines WHERE id IS NOT NULL AND job IS NOT NULL)"""

CSV_LOAD_HIRES = f"""
WITH {EXTRACTED_HIRES}
SELECT {HIRE_COLUMNS} FROM hired_employees UNION ALL SELECT {HIRE_COLUMNS} FROM extracted
"""

CSV_LOAD_UNTYPED = f"""
WITH lines AS {build_csv_fields_subquery("hires_csv")},
sized AS (
    SELECT f, first(len(f)) OVER (ORDER BY file_name, line_no) AS width FROM lines
),
cut AS (SELECT f[1:width] AS f FROM sized WHERE list_count(f[1:width]) = width)
SELECT f[1] AS _c0, f[2] AS _c1, f[3] AS _c2, f[4] AS _c3, f[5] AS _c4 FROM cut
"""

MIGRATE_ALL_TABLES = f"""
WITH {EXTRACTED_HIRES}, {EXTRACTED_DIMENSIONS},
counts (table_name, rows_read, rows_loaded) AS (
    SELECT 'hired_employees', count(*), (SELECT count(*) FROM extracted) FROM hire_lines
    UNION ALL
    SELECT 'departments', count(*), (SELECT count(*) FROM extracted_departments)
    FROM department_lines
    UNION ALL
    SELECT 'jobs', count(*), (SELECT count(*) FROM extracted_jobs) FROM job_lines
)
SELECT *, rows_read - rows_loaded AS rows_dropped FROM counts
"""

CSV_TO_QUARTERLY_REPORT = f"""
WITH {EXTRACTED_HIRES}, {EXTRACTED_DIMENSIONS},
{build_enriched_hires_cte("extracted", "extracted_departments", "extracted_jobs")}
SELECT department, job, quarter, count(*) AS count FROM pairings WHERE year = 2021 GROUP BY ALL
"""

CSV_QUARANTINE = f"""
WITH {EXTRACTED_HIRES},
faulty AS (
    SELECT *, list_position(
        [id IS NULL, name IS NULL, datetime IS NULL, department_id IS NULL, job_id IS NULL], true
    ) AS place
    FROM hire_lines
)
SELECT file_name, line_no, line,
    ['id', 'name', 'datetime', 'department_id', 'job_id'][place] AS field,
    CASE WHEN f[place] IS NULL THEN 'empty' ELSE 'unparsable' END AS reason
FROM faulty WHERE place > 0
"""

CSV_LOAD_RESUME = f"""
WITH {EXTRACTED_HIRES}
SELECT file_name,
    (SELECT count(*) FROM hire_lines x WHERE x.file_name = files.file_name) AS rows_read,
    (SELECT count(*) FROM extracted x WHERE x.file_name = files.file_name) AS rows_loaded
FROM (SELECT DISTINCT file_name FROM hires_csv) files
"""

CSV_TO_INGEST_BATCHES = f"""
WITH {EXTRACTED_HIRES},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS place FROM extracted
)
SELECT file_name, ((place + 999) // 1000)::INT AS batch_no, count(*) AS records,
    min(line_no) AS first_line_no, max(line_no) AS last_line_no,
    to_json({{'table': 'hired_employees', 'rows': list({{
        'id': id, 'name': name,
        'datetime': strftime(timezone('UTC', datetime), '%Y-%m-%d %H:%M:%S'),
        'department_id': department_id, 'job_id': job_id
    }} ORDER BY line_no)}})::VARCHAR AS body
FROM numbered GROUP BY 1, 2
"""

MIGRATION_RECONCILE = f"""
WITH {EXTRACTED_HIRES},
source AS (
    SELECT id, list_sort(list(to_json((name, datetime, department_id, job_id))::VARCHAR)) AS a
    FROM extracted GROUP BY id
),
target AS (
    SELECT id, list_sort(list(to_json((name, datetime, department_id, job_id))::VARCHAR)) AS b
    FROM hired_employees WHERE id IS NOT NULL GROUP BY id
)
SELECT id,
    CASE WHEN b IS NULL THEN 'only_extract' WHEN a IS NULL THEN 'only_table'
         WHEN list_has_all(a, b) AND list_has_all(b, a) THEN 'repeats' ELSE 'different' END
        AS status,
    coalesce(len(a), 0) AS extract_rows, coalesce(len(b), 0) AS table_rows
FROM source FULL JOIN target USING (id) WHERE a IS DISTINCT FROM b
"""
