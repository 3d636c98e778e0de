"""DuckDB SQL equivalents of the jobs in ``plans.quality``."""

from hirehouse.plans.shared_sql import DECLARED_FIELDS, HIRE_COLUMNS

STORED_ROWS = """
stored (table_name, id, doc) AS (
    SELECT 'hired_employees', id, to_json(t) FROM hired_employees t
    UNION ALL SELECT 'departments', id, to_json(t) FROM departments t
    UNION ALL SELECT 'jobs', id, to_json(t) FROM jobs t
)"""

NULL_CONSTRAINT_AUDIT = f"""
WITH {DECLARED_FIELDS}, {STORED_ROWS}
SELECT table_name, field, count(doc) AS row_count,
    count(doc) FILTER ((doc ->> field) IS NULL) AS null_rows,
    count(doc) FILTER (kind = 'string' AND trim(doc ->> field, ' ') = '') AS blank_rows,
    null_rows = 0 AS passed
FROM declared LEFT JOIN stored USING (table_name)
WHERE required AND table_name IN ('hired_employees', 'departments', 'jobs')
GROUP BY table_name, field
"""

DUPLICATE_ID_AUDIT = f"""
WITH {STORED_ROWS}
SELECT table_name, id, count(*) AS row_count, count(DISTINCT doc::VARCHAR) AS versions,
    CASE WHEN versions = 1 THEN 'repeated' ELSE 'conflicting' END AS kind
FROM stored WHERE id IS NOT NULL GROUP BY table_name, id HAVING count(*) > 1
"""

ORPHAN_KEY_AUDIT = """
SELECT field, ref_id, count(*) AS hires, min(datetime) AS first_hire, max(datetime) AS last_hire
FROM (
    SELECT 'department_id' AS field, department_id AS ref_id, datetime
    FROM hired_employees ANTI JOIN departments d ON d.id = department_id
    UNION ALL
    SELECT 'job_id', job_id, datetime FROM hired_employees ANTI JOIN jobs j ON j.id = job_id
)
WHERE ref_id IS NOT NULL GROUP BY ALL
"""

HIRES_DEDUPLICATE = f"""
SELECT {HIRE_COLUMNS}, count(*) OVER (PARTITION BY id) AS merged_rows
FROM hired_employees WHERE id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY id
    ORDER BY (name IS NULL)::INT + (datetime IS NULL)::INT + (department_id IS NULL)::INT
        + (job_id IS NULL)::INT,
        datetime DESC NULLS LAST, department_id NULLS LAST, job_id NULLS LAST, name NULLS LAST
)
UNION ALL
SELECT {HIRE_COLUMNS}, count(*) FROM hired_employees WHERE id IS NULL GROUP BY ALL
"""

EMPLOYEE_IDENTITY_GROUPS = """
WITH RECURSIVE anchored AS (
    SELECT DISTINCT id, min(id) OVER (PARTITION BY datetime, lower(trim(name, ' '))) AS anchor
    FROM hired_employees WHERE id IS NOT NULL AND datetime IS NOT NULL AND trim(name, ' ') <> ''
),
links (a, b) AS (SELECT id, anchor FROM anchored UNION SELECT anchor, id FROM anchored),
labels (id, person_id) USING KEY (id) AS (
    SELECT DISTINCT id, id FROM hired_employees WHERE id IS NOT NULL
    UNION ALL
    SELECT b, min(changed.person_id)
    FROM labels changed JOIN links ON a = changed.id JOIN recurring.labels known ON known.id = b
    WHERE changed.person_id < known.person_id GROUP BY b
)
SELECT id, person_id, count(*) OVER (PARTITION BY person_id) AS group_size FROM labels
"""
