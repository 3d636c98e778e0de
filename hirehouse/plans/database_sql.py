"""DuckDB reference queries for the jobs in ``plans.database``."""

from hirehouse.plans.backups_sql import SNAPSHOT_FOLDERS
from hirehouse.plans.load_sql import MIGRATE_ALL_TABLES
from hirehouse.plans.reports_sql import DEPARTMENTS_ABOVE_AVERAGE, HIRING_QUARTERLY
from hirehouse.plans.shared_sql import (
    DECLARED_FIELDS,
    HIRE_COLUMNS,
    POSTED_HIRES,
    parse_posted_time_sql,
)

DATABASE_APPEND_SCAN = "SELECT * FROM hired_employees"

DATABASE_SUBQUERY_SCAN = """
SELECT datetime, department, job
FROM hired_employees h JOIN departments d ON d.id = h.department_id JOIN jobs j ON j.id = h.job_id
"""

DATABASE_BACKUP_RESTORE = f"""
SELECT 'backup' AS source, {HIRE_COLUMNS} FROM hired_employees
UNION ALL
SELECT 'database', {HIRE_COLUMNS} FROM hire_snapshots
WHERE snapshot_id = (SELECT min(snapshot_id) FROM hire_snapshots)
"""

DATABASE_MIGRATE_ALL_TABLES = MIGRATE_ALL_TABLES

DATABASE_HIRING_QUARTERLY = HIRING_QUARTERLY

DATABASE_DEPARTMENTS_ABOVE_AVERAGE = DEPARTMENTS_ABOVE_AVERAGE

DATABASE_INGEST_BATCHES = f"""
WITH {POSTED_HIRES}
SELECT table_name, {HIRE_COLUMNS} FROM posted
UNION ALL BY NAME
SELECT table_name, id, item ->> '$.department' AS department
FROM accepted WHERE table_name = 'departments'
UNION ALL BY NAME
SELECT table_name, id, item ->> '$.job' AS job FROM accepted WHERE table_name = 'jobs'
UNION ALL BY NAME
SELECT table_name, id, try_cast(item ->> '$.amount' AS DECIMAL(10, 2)) AS amount,
    {parse_posted_time_sql("(item ->> '$.sent')")} AS sent
FROM accepted WHERE table_name = 'offers'
"""

DATABASE_DISASTER_RECOVERY = f"""
WITH {DECLARED_FIELDS}, {SNAPSHOT_FOLDERS},
newest AS (
    SELECT table_name, max(snapshot_id) AS snapshot_id
    FROM folders SEMI JOIN declared USING (table_name)
    WHERE finished AND taken_at IS NOT NULL GROUP BY 1
)
SELECT table_name, snapshot_id, {HIRE_COLUMNS}
FROM newest JOIN hire_snapshots USING (snapshot_id) WHERE table_name = 'hired_employees'
UNION ALL BY NAME
SELECT * FROM newest, departments WHERE table_name = 'departments'
UNION ALL BY NAME
SELECT * FROM newest, jobs WHERE table_name = 'jobs'
"""
