"""DuckDB reference queries for the jobs in ``plans.backups``, with their default arguments."""

from hirehouse.plans.shared_sql import (
    DECLARED_FIELDS,
    HIRE_COLUMNS,
    VALIDATED_BATCHES,
    POSTED_HIRES,
    parse_snapshot_time_sql,
)

BACKUP_TABLE = "SELECT '20230102T030405Z' AS snapshot_id, * FROM hired_employees"

BACKUP_ALL_TABLES = f"""
WITH {DECLARED_FIELDS},
stored (table_name, row_count) AS (
    SELECT 'hired_employees', count(*) FROM hired_employees
    UNION ALL SELECT 'departments', count(*) FROM departments
    UNION ALL SELECT 'jobs', count(*) FROM jobs
)
SELECT table_name, 'success' AS status, '20230102T030405Z' AS snapshot_id,
    table_name || '/20230102T030405Z' AS path, row_count, NULL::VARCHAR AS error
FROM stored SEMI JOIN declared USING (table_name)
UNION ALL
SELECT DISTINCT table_name, 'error', NULL, NULL, NULL,
    'UnknownTableError: table ''' || table_name || ''' does not exist'
FROM declared ANTI JOIN stored USING (table_name)
"""

SNAPSHOT_CATALOG = """
SELECT 'hired_employees' AS table_name, snapshot_id, 'hired_employees/' || snapshot_id AS path,
    count(*) AS row_count
FROM hire_snapshots GROUP BY snapshot_id ORDER BY snapshot_id
"""

RESTORE_SNAPSHOT = f"""
WITH saved AS (SELECT {HIRE_COLUMNS} FROM hire_snapshots WHERE snapshot_id = '20220101T020000Z')
SELECT * FROM saved UNION ALL SELECT * FROM hired_employees WHERE NOT EXISTS (FROM saved)
"""

BACKUP_RESTORE_CYCLE = f"""
WITH {POSTED_HIRES}
SELECT step::INT AS step, CASE WHEN step = 5 THEN 'error' ELSE 'success' END AS status,
    (SELECT count(*) FROM hired_employees)
        + CASE WHEN step IN (2, 3, 6) THEN (SELECT count(*) FROM posted) ELSE 0 END AS table_rows,
    '20230101T000000Z' || CASE WHEN step >= 3 THEN ',20230102T000000Z' ELSE '' END AS snapshots
FROM range(1, 7) steps (step)
"""

RESTORE_AND_REPLAY = f"""
WITH {POSTED_HIRES},
timed AS (SELECT *, {parse_snapshot_time_sql("snapshot_id")} AS taken_at FROM hire_snapshots),
base AS (SELECT max(taken_at) FROM timed WHERE taken_at <= TIMESTAMPTZ '2022-07-01 00:00:00Z')
SELECT {HIRE_COLUMNS} FROM timed WHERE taken_at = (FROM base)
UNION ALL
SELECT {HIRE_COLUMNS} FROM posted
WHERE received_at <= TIMESTAMPTZ '2022-07-01 00:00:00Z'
    AND coalesce(received_at > (FROM base), true)
"""

RESTORE_PREVIEW = f"""
SELECT {HIRE_COLUMNS}, count(*) FILTER (in_table) AS table_copies,
    count(*) FILTER (NOT in_table) AS snapshot_copies,
    CASE WHEN table_copies > snapshot_copies THEN 'lost' ELSE 'regained' END AS effect
FROM (
    SELECT {HIRE_COLUMNS}, true AS in_table FROM hired_employees
    UNION ALL
    SELECT {HIRE_COLUMNS}, false FROM hire_snapshots
    WHERE snapshot_id = (SELECT max(snapshot_id) FROM hire_snapshots)
)
GROUP BY {HIRE_COLUMNS} HAVING table_copies <> snapshot_copies
"""

NUMBERED_SNAPSHOTS = """
sequence AS (
    SELECT snapshot_id, row_number() OVER (ORDER BY snapshot_id) AS n
    FROM (SELECT DISTINCT snapshot_id FROM hire_snapshots)
),
numbered AS (SELECT * FROM hire_snapshots JOIN sequence USING (snapshot_id))"""

SNAPSHOT_CHANGE_FEED = f"""
WITH {NUMBERED_SNAPSHOTS},
sides AS (
    SELECT n, 1 AS is_after, {HIRE_COLUMNS} FROM numbered WHERE id IS NOT NULL
    UNION ALL SELECT n + 1, 0, {HIRE_COLUMNS} FROM numbered WHERE id IS NOT NULL
),
versions AS (
    SELECT n, {HIRE_COLUMNS}, sum(1 - is_after) AS old, sum(is_after) AS new FROM sides GROUP BY ALL
),
cells AS (
    SELECT n, id, old, new, unnest([1, 2, 3, 4]) AS place,
        unnest([name, epoch_us(datetime)::VARCHAR, department_id::VARCHAR, job_id::VARCHAR]) AS text
    FROM versions
),
one_sided AS (
    SELECT DISTINCT n, id, place FROM cells
    GROUP BY n, id, place, text HAVING sum(old) = 0 OR sum(new) = 0
),
fields AS (
    SELECT n, id,
        string_agg(['name', 'datetime', 'department_id', 'job_id'][place], ',' ORDER BY place)
            AS listed
    FROM one_sided GROUP BY ALL
),
changes AS (
    SELECT n, id, sum(old)::BIGINT AS rows_before, sum(new)::BIGINT AS rows_after
    FROM versions GROUP BY n, id HAVING bool_or(old <> new)
)
SELECT this.snapshot_id, id, previous.snapshot_id AS previous_id,
    CASE WHEN rows_before = 0 THEN 'inserted' WHEN rows_after = 0 THEN 'deleted' ELSE 'updated' END
        AS change_type,
    rows_before, rows_after,
    CASE WHEN change_type = 'updated' THEN coalesce(listed, '') END AS changed_fields
FROM changes LEFT JOIN fields USING (n, id)
JOIN sequence this ON this.n = changes.n
JOIN sequence previous ON previous.n = changes.n - 1
"""

SNAPSHOT_ROW_HISTORY = f"""
WITH {NUMBERED_SNAPSHOTS},
marked AS (
    SELECT *, n - row_number() OVER (PARTITION BY {HIRE_COLUMNS} ORDER BY n) AS run
    FROM (SELECT DISTINCT * FROM numbered)
),
runs AS (
    SELECT {HIRE_COLUMNS}, min(snapshot_id) AS valid_from, max(n) + 1 AS n
    FROM marked GROUP BY {HIRE_COLUMNS}, run
)
SELECT {HIRE_COLUMNS}, valid_from, snapshot_id AS valid_to FROM runs LEFT JOIN sequence USING (n)
"""

INCREMENTAL_BACKUP = f"""
WITH {NUMBERED_SNAPSHOTS},
own AS (SELECT n, {HIRE_COLUMNS} FROM numbered),
inherited AS (SELECT n + 1 AS n, {HIRE_COLUMNS} FROM numbered),
added AS (FROM own EXCEPT ALL FROM inherited),
removed AS (FROM inherited EXCEPT ALL FROM own)
SELECT snapshot_id,
    (SELECT count(*) FROM added WHERE added.n = s.n) AS rows_added,
    (SELECT count(*) FROM removed WHERE removed.n = s.n) AS rows_removed,
    (SELECT count(*) FROM own WHERE own.n = s.n) AS rows_rebuilt
FROM sequence s
"""

SNAPSHOT_FOLDERS = f"""
folders AS (
    SELECT p[2] AS table_name, p[3] AS snapshot_id, {parse_snapshot_time_sql("p[3]")} AS taken_at,
        bool_or(p[4:] = ['_SUCCESS']) AS finished,
        count(*) FILTER (is_data) AS data_files,
        coalesce(sum(size_bytes) FILTER (is_data), 0)::BIGINT AS data_bytes,
        sum(size_bytes)::BIGINT AS total_bytes
    FROM (
        SELECT *, string_split(file_path, '/') AS p, len(p) = 4 AND p[4] LIKE '%.avro' AS is_data
        FROM backup_files
    )
    WHERE p[1] = 'backups' AND len(p) >= 4 GROUP BY ALL
)"""

LIST_SNAPSHOTS = f"""
WITH {DECLARED_FIELDS}, {SNAPSHOT_FOLDERS}
SELECT table_name, snapshot_id,
    (row_number() OVER (PARTITION BY table_name ORDER BY snapshot_id))::INT AS snapshot_no,
    taken_at, finished, data_files, data_bytes
FROM folders SEMI JOIN declared USING (table_name) ORDER BY table_name, snapshot_id
"""

SNAPSHOT_RETENTION = f"""
WITH {SNAPSHOT_FOLDERS},
dated AS (FROM folders WHERE taken_at IS NOT NULL),
compared AS (
    SELECT a.table_name, a.snapshot_id, a.finished, a.total_bytes, count(b.finished) AS newer,
        count(*) FILTER (b.snapshot_id[:6] = a.snapshot_id[:6]) AS newer_in_month
    FROM dated a LEFT JOIN dated b
        ON b.table_name = a.table_name AND b.finished AND b.snapshot_id > a.snapshot_id
    GROUP BY ALL
)
SELECT table_name, snapshot_id,
    CASE WHEN finished AND newer < 7 THEN 'keep_recent'
         WHEN finished AND newer_in_month = 0 THEN 'keep_monthly'
         WHEN NOT finished AND newer = 0 THEN 'keep_running' ELSE 'expire' END AS decision,
    total_bytes
FROM compared
"""

BACKUP_EXPOSURE = f"""
WITH {VALIDATED_BATCHES}, {SNAPSHOT_FOLDERS},
covered AS (
    SELECT *, (
        SELECT min(snapshot_id) FROM folders f
        WHERE f.table_name = b.table_name AND finished AND taken_at >= b.received_at
    ) AS snapshot_id
    FROM judged b WHERE status = 'success'
)
SELECT table_name, snapshot_id, count(*) AS batches, sum(ingested)::BIGINT AS records,
    min(received_at) AS waiting_since
FROM covered GROUP BY ALL
"""
