"""DuckDB SQL equivalents of the jobs in ``plans.streams``."""

from hirehouse.plans.reports_sql import ABOVE_AVERAGE
from hirehouse.plans.shared_sql import (
    EXTRACTED_HIRES,
    HIRE_COLUMNS,
    VALIDATED_BATCHES,
    POSTED_HIRES,
    build_dated_hires_cte,
    build_enriched_hires_cte,
)

STREAM_INGEST = (
    f"WITH {VALIDATED_BATCHES} SELECT batch_id, row_no, table_name, id FROM accepted"
)

STREAM_INGEST_ONCE = f"WITH {POSTED_HIRES} SELECT DISTINCT {HIRE_COLUMNS} FROM posted"

STREAM_CSV_LOAD = (
    f"WITH {EXTRACTED_HIRES} SELECT file_name, {HIRE_COLUMNS} FROM extracted"
)

STREAM_DIMENSION_UPSERT = f"""
WITH {VALIDATED_BATCHES},
winners AS (
    SELECT table_name, id,
        item ->> CASE table_name WHEN 'jobs' THEN '$.job' ELSE '$.department' END AS name,
        received_at AS updated_at
    FROM accepted WHERE table_name IN ('departments', 'jobs') AND id IS NOT NULL
    QUALIFY 1 = row_number()
        OVER (PARTITION BY table_name, id ORDER BY received_at DESC, batch_id DESC, row_no DESC)
),
stored (table_name, id, name) AS (
    SELECT 'departments', id, min(department) FROM departments GROUP BY id
    UNION ALL SELECT 'jobs', id, min(job) FROM jobs GROUP BY id
)
SELECT * FROM winners
UNION ALL
SELECT *, NULL FROM stored ANTI JOIN winners USING (table_name, id) WHERE id IS NOT NULL
"""

STREAM_HIRING_QUARTERLY = f"""
WITH {build_enriched_hires_cte()}
SELECT year, quarter, department, job, count(*) AS count FROM pairings GROUP BY ALL
"""

STREAM_DEPARTMENTS_ABOVE_AVERAGE = f"""
WITH {POSTED_HIRES}, {build_dated_hires_cte("posted")}, {ABOVE_AVERAGE}
SELECT year, id, department, count FROM above
"""

STREAM_INGEST_MONITOR = f"""
WITH {VALIDATED_BATCHES}
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', received_at))) AS window_start,
    count(*) AS batches, count(*) FILTER (status <> 'success') AS rejected,
    sum(ingested)::BIGINT AS records, 100 * rejected / batches AS reject_pct
FROM judged GROUP BY 1
"""

STREAM_UPLOAD_SESSIONS = """
WITH marked AS (
    SELECT *, epoch_us(received_at)
        - lag(epoch_us(received_at)) OVER (PARTITION BY sender ORDER BY received_at) AS pause
    FROM ingest_requests
),
numbered AS (
    SELECT *,
        count(*) FILTER (pause > 1800000000) OVER (PARTITION BY sender ORDER BY received_at) AS n
    FROM marked
)
SELECT sender, min(received_at) AS first_post, max(received_at) AS last_post, count(*) AS batches,
    coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes
FROM numbered GROUP BY sender, n
"""
