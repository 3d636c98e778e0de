"""DuckDB SQL equivalents of the jobs in ``plans.ingest``."""

from hirehouse.plans.shared_sql import (
    HIRE_COLUMNS,
    HIRE_FIELD_EXPRESSIONS,
    VALIDATED_BATCHES,
    POSTED_HIRES,
    parse_id_sql,
    parse_posted_time_sql,
)

INGEST_BATCHES = f"WITH {VALIDATED_BATCHES} SELECT batch_id, table_name, status, ingested FROM judged"

INGEST_STRICT = f"""
WITH {VALIDATED_BATCHES},
ranked AS (
    SELECT batch_id, row_no, CASE
        WHEN NOT present THEN 1
        WHEN text IS NULL THEN 2
        WHEN kind = 'long' AND {parse_id_sql("text")} IS NULL THEN 3
        WHEN kind = 'timestamp' AND {parse_posted_time_sql("text")} IS NULL THEN 3 END AS rank
    FROM required_values
),
worst AS (
    SELECT batch_id, ['missing_field', 'null_value', 'invalid_value'][min(rank)] AS reason,
        count(DISTINCT row_no) AS bad
    FROM ranked WHERE rank IS NOT NULL GROUP BY batch_id
)
SELECT batch_id, coalesce(fault, reason, 'success') AS status, coalesce(bad, 0) AS bad_records,
    CASE WHEN reason IS NULL THEN ingested ELSE 0 END AS ingested
FROM judged LEFT JOIN worst USING (batch_id)
"""

STRICT_MODE_IMPACT = f"""
SELECT sender, table_name, count(*) AS batches, sum(today.ingested)::BIGINT AS records,
    count(*) FILTER (tighter.status <> 'success') AS rejected_batches,
    sum(today.ingested - tighter.ingested)::BIGINT AS rejected_records,
    sum(bad_records)::BIGINT AS bad_records
FROM ({INGEST_BATCHES}) today
JOIN ({INGEST_STRICT}) tighter USING (batch_id) JOIN ingest_requests USING (batch_id)
WHERE today.status = 'success' GROUP BY ALL
"""

INGEST_REJECT_LOG = f"""
WITH {VALIDATED_BATCHES}
SELECT batch_id, row_no, field, reason, table_name, received_at AS rejected_at,
    item::VARCHAR AS payload
FROM field_faults
UNION ALL
SELECT batch_id, NULL, NULL, fault, table_name, received_at, NULL
FROM judged WHERE fault IS NOT NULL
"""

INGEST_HIRES = f"""
WITH {POSTED_HIRES}
SELECT {HIRE_COLUMNS} FROM hired_employees UNION ALL SELECT {HIRE_COLUMNS} FROM posted
"""

INGEST_OFFERS = f"""
WITH {VALIDATED_BATCHES}
SELECT batch_id, row_no, id, try_cast(item ->> '$.amount' AS DECIMAL(10, 2)) AS amount,
    {parse_posted_time_sql("(item ->> '$.sent')")} AS sent
FROM accepted WHERE table_name = 'offers'
"""

INGEST_UPSERT_HIRES = f"""
WITH {POSTED_HIRES},
winners AS (
    SELECT {HIRE_COLUMNS} FROM posted WHERE id IS NOT NULL
    QUALIFY 1 = row_number()
        OVER (PARTITION BY id ORDER BY received_at DESC, batch_id DESC, row_no DESC)
)
SELECT * FROM winners UNION ALL SELECT * FROM hired_employees ANTI JOIN winners USING (id)
"""

INGEST_SALVAGE_REJECTED = f"""
WITH {VALIDATED_BATCHES},
converted AS (
    SELECT batch_id, row_no, {parse_id_sql("(item ->> '$.id')")} AS id, {HIRE_FIELD_EXPRESSIONS}
    FROM elements
    WHERE table_name = 'hired_employees'
        AND batch_id IN (SELECT batch_id FROM judged WHERE status <> 'success')
)
SELECT * FROM converted WHERE COLUMNS(*) IS NOT NULL
"""

INGEST_KEY_DRIFT = rf"""
WITH {VALIDATED_BATCHES},
keys AS (
    SELECT *, unnest(list_distinct(json_keys(item))) AS field
    FROM elements WHERE fault IS NULL OR fault = 'batch_size'
),
typed AS (SELECT *, item -> ('$."' || field || '"') AS found FROM keys)
SELECT table_name, field,
    CASE WHEN json_type(found) = 'VARCHAR' THEN 'string'
         WHEN json_type(found) IN ('NULL', 'BOOLEAN', 'ARRAY', 'OBJECT')
            THEN lower(json_type(found))
         WHEN regexp_full_match(found::VARCHAR, '-?\d+') THEN 'integer'
         ELSE 'fraction' END AS json_kind,
    kind IS NOT NULL AS declared, count(*) AS records, count(DISTINCT batch_id) AS batches,
    min(received_at) AS first_seen, max(received_at) AS last_seen
FROM typed LEFT JOIN declared USING (table_name, field) GROUP BY ALL
"""

INGEST_RETRY_AUDIT = """
SELECT batch_id, sender, first(batch_id) OVER same AS first_batch_id,
    (row_number() OVER same)::INT AS attempt,
    (epoch_us(received_at) - epoch_us(first(received_at) OVER same)) / 1e6 AS delay_seconds
FROM ingest_requests WHERE body IS NOT NULL
WINDOW same AS (PARTITION BY sender, body ORDER BY received_at, batch_id)
QUALIFY attempt > 1
"""

INGEST_CONVERSION_LOSSES = f"""
WITH {POSTED_HIRES},
cells AS (
    SELECT sender, received_at, item,
        unnest(['id', 'name', 'datetime', 'department_id', 'job_id']) AS field,
        unnest([id IS NULL, name IS NULL, datetime IS NULL, department_id IS NULL, job_id IS NULL])
            AS is_null
    FROM posted
),
marked AS (SELECT *, json_type(item, '$.' || field) = 'NULL' AS was_null FROM cells)
SELECT sender, field, count(*) AS records, count(*) FILTER (was_null) AS sent_null,
    count(*) FILTER (is_null AND NOT was_null) AS lost,
    min(received_at) FILTER (is_null AND NOT was_null) AS first_lost_at
FROM marked GROUP BY ALL
"""

INGEST_REFERENCE_CHECK = f"""
WITH {POSTED_HIRES},
unresolved AS (
    SELECT batch_id, row_no, received_at, 'department_id' AS field, 'departments' AS table_name,
        department_id AS ref_id
    FROM posted ANTI JOIN departments d ON d.id = department_id
    UNION ALL
    SELECT batch_id, row_no, received_at, 'job_id', 'jobs', job_id
    FROM posted ANTI JOIN jobs j ON j.id = job_id
),
first_posts AS (
    SELECT table_name, id AS ref_id, min(received_at) AS posted_at FROM accepted GROUP BY ALL
)
SELECT batch_id, row_no, field, ref_id, posted_at,
    CASE WHEN posted_at IS NULL THEN 'unknown' WHEN posted_at > received_at THEN 'posted_later'
         ELSE 'posted_in_time' END AS status
FROM unresolved LEFT JOIN first_posts USING (table_name, ref_id) WHERE ref_id IS NOT NULL
"""
