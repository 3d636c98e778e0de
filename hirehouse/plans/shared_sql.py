"""DuckDB common table expressions (CTEs) shared across the jobs' SQL queries."""


def build_dated_hires_cte(source: str = "hired_employees") -> str:
    """Build the ``dated`` CTE: timestamped hires with UTC ``day``, ``year`` and ``quarter``."""
    return f"""
dated AS (
    SELECT *, year(day)::INT AS year, quarter(day)::INT AS quarter
    FROM (SELECT *, timezone('UTC', datetime)::DATE AS day FROM {source})
    WHERE datetime IS NOT NULL
)"""


def build_enriched_hires_cte(
    source: str = "hired_employees",
    departments: str = "departments",
    jobs: str = "jobs",
) -> str:
    """Build the ``pairings`` CTE: dated hires joined to every matching department and job name."""
    return f"""{build_dated_hires_cte(source)},
pairings AS (
    SELECT h.*, d.department, j.job
    FROM dated h JOIN {departments} d ON d.id = h.department_id JOIN {jobs} j ON j.id = h.job_id
)"""


def parse_id_sql(expr: str) -> str:
    """Return SQL that parses a string as a 64-bit integer, or null if invalid."""
    return rf"CASE WHEN regexp_full_match({expr}, '[+-]?\d+') THEN try_cast({expr} AS BIGINT) END"


def parse_posted_time_sql(expr: str) -> str:
    """Return SQL that parses ``yyyy-MM-dd HH:mm:ss`` as a UTC timestamp, or null if invalid."""
    return rf"""CASE WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d')
        THEN timezone('UTC', try_cast({expr} AS TIMESTAMP)) END"""


def parse_snapshot_time_sql(expr: str) -> str:
    """Return SQL that parses a snapshot id as a UTC timestamp, or null if invalid."""
    return rf"""CASE WHEN regexp_full_match({expr}, '\d{{8}}T\d{{6}}Z')
        THEN timezone('UTC', try_strptime({expr}, '%Y%m%dT%H%M%SZ')) END"""


def build_csv_fields_subquery(source: str) -> str:
    """Build a subquery splitting non-blank CSV lines into unquoted fields ``f`` (null if empty)."""
    return rf"""(
    SELECT *, [
        nullif(CASE WHEN x LIKE '"%"' THEN regexp_replace(x[2:-2], '\\(["\\])', '\1', 'g')
               ELSE x END, '')
        FOR x IN regexp_extract_all(line || ',', '("(?:[^"\\]|\\.)*"|[^,]*),', 1)
    ] AS f
    FROM {source} WHERE trim(line, ' ') <> ''
)"""


HIRE_COLUMNS = "id, name, datetime, department_id, job_id"

EXTRACTED_HIRES = rf"""
hire_lines AS (
    SELECT *, {parse_id_sql("f[1]")} AS id, f[2] AS name,
        CASE WHEN regexp_full_match(f[3], '\d{{4}}-\d\d-\d\d([T ][\d:.]+)?')
             THEN timezone('UTC', try_cast(f[3] AS TIMESTAMP))
             WHEN regexp_full_match(f[3], '\d{{4}}-\d\d-\d\d[T ][\d:.]+(Z|[+-][\d:]+)')
             THEN try_cast(f[3] AS TIMESTAMPTZ) END AS datetime,
        {parse_id_sql("f[4]")} AS department_id, {parse_id_sql("f[5]")} AS job_id
    FROM {build_csv_fields_subquery("hires_csv")}
),
extracted AS (
    SELECT * FROM hire_lines
    WHERE id IS NOT NULL AND name IS NOT NULL AND datetime IS NOT NULL
        AND department_id IS NOT NULL AND job_id IS NOT NULL
)"""

DECLARED_FIELDS = r"""
declared AS (
    SELECT table_name, f ->> 'name' AS field, f ->> 'type' AS kind,
        NOT (f ->> 'nullable')::BOOLEAN AS required
    FROM (
        SELECT file_name[8:-6] AS table_name, unnest(json_extract(file_text, '$.fields[*]')) AS f
        FROM table_schemas
        WHERE regexp_full_match(file_name, 'schema_.+\.json') AND json_valid(file_text)
    )
)"""

VALIDATED_BATCHES = f"""{DECLARED_FIELDS},
envelopes AS MATERIALIZED (
    SELECT batch_id, received_at, sender,
        CASE WHEN json_type(doc, '$.table') = 'VARCHAR' THEN doc ->> '$.table' END AS table_name,
        CASE WHEN json_type(doc, '$.rows') = 'ARRAY' THEN doc -> '$.rows[*]' END AS items
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM ingest_requests)
),
shaped AS (
    SELECT *, CASE
        WHEN table_name IS NULL OR items IS NULL
            OR len([x FOR x IN items IF json_type(x) IS DISTINCT FROM 'OBJECT']) > 0
            THEN 'malformed_body'
        WHEN table_name NOT IN (SELECT table_name FROM declared) THEN 'unknown_table'
        WHEN len(items) NOT BETWEEN 1 AND 1000 THEN 'batch_size' END AS fault
    FROM envelopes
),
elements AS MATERIALIZED (
    SELECT * EXCLUDE (items), unnest(items) AS item, generate_subscripts(items, 1)::INT AS row_no
    FROM shaped
),
required_values AS (
    SELECT e.*, field, kind, list_contains(json_keys(item), field) AS present,
        item ->> ('$."' || field || '"') AS text
    FROM elements e JOIN declared USING (table_name)
    WHERE fault IS NULL AND required
),
field_faults AS (
    SELECT *, CASE WHEN present THEN 'null_value' ELSE 'missing_field' END AS reason
    FROM required_values WHERE NOT present OR (kind = 'timestamp' AND text IS NULL)
),
judged AS MATERIALIZED (
    SELECT batch_id, received_at, sender, table_name, fault,
        coalesce(fault, reason, 'success') AS status,
        CASE WHEN status = 'success' THEN len(items) ELSE 0 END AS ingested
    FROM shaped
    LEFT JOIN (SELECT batch_id, min(reason) AS reason FROM field_faults GROUP BY 1) USING (batch_id)
),
accepted AS (
    SELECT *, {parse_id_sql("(item ->> '$.id')")} AS id
    FROM elements WHERE batch_id IN (SELECT batch_id FROM judged WHERE status = 'success')
)"""

HIRE_FIELD_EXPRESSIONS = f"""item ->> '$.name' AS name,
    {parse_posted_time_sql("(item ->> '$.datetime')")} AS datetime,
    {parse_id_sql("(item ->> '$.department_id')")} AS department_id,
    {parse_id_sql("(item ->> '$.job_id')")} AS job_id"""

POSTED_HIRES = f"""{VALIDATED_BATCHES},
posted AS (SELECT *, {HIRE_FIELD_EXPRESSIONS} FROM accepted WHERE table_name = 'hired_employees')"""
