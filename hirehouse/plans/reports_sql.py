"""DuckDB SQL equivalents of the jobs in ``plans.reports``, using their default arguments."""

from hirehouse.plans.shared_sql import (
    HIRE_COLUMNS,
    POSTED_HIRES,
    build_dated_hires_cte,
    build_enriched_hires_cte,
)

HIRING_QUARTERLY = f"""
WITH {build_enriched_hires_cte()}
SELECT department, job, quarter, count(*) AS count
FROM pairings WHERE year = 2021
GROUP BY ALL ORDER BY department NULLS FIRST, job NULLS FIRST, quarter
"""

HIRING_QUARTERLY_WIDE = f"""
WITH {build_enriched_hires_cte()}
SELECT department, job,
    count(*) FILTER (quarter = 1) AS q1, count(*) FILTER (quarter = 2) AS q2,
    count(*) FILTER (quarter = 3) AS q3, count(*) FILTER (quarter = 4) AS q4, count(*) AS total
FROM pairings WHERE year = 2021
GROUP BY ALL ORDER BY department NULLS FIRST, job NULLS FIRST
"""

ABOVE_AVERAGE = """
totals AS (
    SELECT year, d.id, department, count(*) AS count
    FROM dated h JOIN departments d ON d.id = h.department_id GROUP BY ALL
),
above AS (
    SELECT *, avg(count) OVER (PARTITION BY year) AS mean_count
    FROM totals QUALIFY count > mean_count
)"""

DEPARTMENTS_ABOVE_AVERAGE = f"""
WITH {build_dated_hires_cte()}, {ABOVE_AVERAGE}
SELECT id, department, count FROM above WHERE year = 2021
ORDER BY count DESC, id, department NULLS FIRST
"""

DEPARTMENT_SHARES = f"""
WITH listed AS (SELECT *, sum(count) OVER () AS total FROM ({DEPARTMENTS_ABOVE_AVERAGE})),
divided AS (SELECT *, 1000 * count // total AS low, 2 * (1000 * count % total) AS rest FROM listed),
nearest AS (
    SELECT *, low + (rest > total OR (rest = total AND low % 2 = 1))::INT AS tenths FROM divided
)
SELECT id, department, count, 100 * count / total AS share_pct,
    concat(tenths // 10, '.', tenths % 10, '%') AS share_label
FROM nearest ORDER BY count DESC, id, department NULLS FIRST
"""

QUARTER_GRID = f"""{build_enriched_hires_cte()},
kept AS (SELECT * FROM pairings WHERE year = 2021 AND department IS NOT NULL),
cells AS (
    SELECT department, unnest((SELECT list(DISTINCT quarter) FROM kept)) AS quarter
    FROM (SELECT DISTINCT department FROM kept)
),
grid AS (
    SELECT quarter, department, count(kept.year) AS count
    FROM cells LEFT JOIN kept USING (quarter, department) GROUP BY ALL
)"""

QUARTER_DEPARTMENT_MATRIX = f"""
WITH {QUARTER_GRID}
SELECT quarter, list(department ORDER BY department) AS departments,
    list(count ORDER BY department) AS counts
FROM grid GROUP BY quarter ORDER BY quarter
"""

HIRING_STACKED_SERIES = f"""
WITH {QUARTER_GRID}
SELECT *,
    (sum(count) OVER (PARTITION BY quarter ORDER BY department) - count)::BIGINT AS stack_bottom
FROM grid ORDER BY quarter, department
"""

HIRING_ROLLUP = f"""
WITH {build_enriched_hires_cte()}
SELECT 4 AS depth, year, quarter, department, job, count(*) AS count,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY year, quarter, department) AS share_pct
FROM pairings GROUP BY year, quarter, department, job
UNION ALL
SELECT 3, year, quarter, department, NULL, count(*),
    100 * count(*) / sum(count(*)) OVER (PARTITION BY year, quarter)
FROM pairings GROUP BY year, quarter, department
UNION ALL
SELECT 2, year, quarter, NULL, NULL, count(*),
    100 * count(*) / sum(count(*)) OVER (PARTITION BY year)
FROM pairings GROUP BY year, quarter
UNION ALL
SELECT 1, year, NULL, NULL, NULL, count(*), 100 * count(*) / sum(count(*)) OVER ()
FROM pairings GROUP BY year
UNION ALL
SELECT 0, NULL, NULL, NULL, NULL, count(*), NULL FROM pairings HAVING count(*) > 0
"""

ABOVE_AVERAGE_STREAKS = f"""
WITH {build_dated_hires_cte()}, {ABOVE_AVERAGE},
runs AS (
    SELECT *, year - row_number() OVER (PARTITION BY id, department ORDER BY year) AS run FROM above
)
SELECT year, id, department, count, mean_count,
    (row_number() OVER (PARTITION BY id, department, run ORDER BY year))::INT AS streak
FROM runs
"""

JOBS_ABOVE_DEPARTMENT_AVERAGE = f"""
WITH {build_dated_hires_cte()},
totals AS (
    SELECT year, department_id, job_id, count(*) AS count FROM dated
    WHERE department_id IS NOT NULL AND job_id IS NOT NULL GROUP BY ALL
),
above AS (
    SELECT *, avg(count) OVER (PARTITION BY year, department_id) AS mean_count
    FROM totals QUALIFY count > mean_count
)
SELECT *, 100 * count / sum(count) OVER (PARTITION BY year, department_id) AS share_pct FROM above
"""

TOP_JOBS_PER_DEPARTMENT = f"""
WITH {build_enriched_hires_cte()}
SELECT year, department,
    (row_number() OVER (PARTITION BY year, department ORDER BY count DESC, job NULLS LAST))::INT
        AS place,
    job, count
FROM (SELECT year, department, job, count(*) AS count FROM pairings GROUP BY ALL)
QUALIFY place <= 3
"""

HIRING_YEAR_OVER_YEAR = f"""
WITH {build_dated_hires_cte()},
totals AS (
    SELECT d.id, department, quarter,
        count(*) FILTER (year = 2021) AS count, count(*) FILTER (year = 2020) AS previous_count
    FROM dated h JOIN departments d ON d.id = h.department_id
    WHERE year IN (2020, 2021) GROUP BY ALL
)
SELECT *, 100 * (count - previous_count) / nullif(previous_count, 0) AS growth_pct FROM totals
"""

DAILY_COUNTS = f"""{build_dated_hires_cte()},
daily AS (
    SELECT department_id, day, count(*) AS hires, count(DISTINCT id) AS distinct_ids
    FROM dated WHERE department_id IS NOT NULL GROUP BY ALL
)"""

HIRING_DAILY_RUNNING = f"""
WITH {DAILY_COUNTS},
calendar AS (
    SELECT department_id, DATE '2021-01-01' + unnest(range(365))::INT AS hire_date
    FROM (SELECT DISTINCT department_id FROM daily WHERE year(day) = 2021)
)
SELECT c.department_id, hire_date,
    coalesce(sum(hires) FILTER (day = hire_date), 0)::BIGINT AS count,
    coalesce(sum(hires) FILTER (year(day) = 2021), 0)::BIGINT AS year_to_date,
    coalesce(sum(hires) FILTER (day >= hire_date - 27), 0)::BIGINT AS trailing_28
FROM calendar c LEFT JOIN daily d ON d.department_id = c.department_id AND day <= hire_date
GROUP BY ALL
"""

HIRING_SPIKE_DAYS = f"""
WITH {DAILY_COUNTS}
SELECT a.department_id, a.day AS hire_date, a.hires AS count,
    coalesce(sum(b.hires), 0) / 28 AS baseline, a.distinct_ids
FROM daily a
LEFT JOIN daily b ON b.department_id = a.department_id AND b.day BETWEEN a.day - 28 AND a.day - 1
WHERE a.hires >= 5
GROUP BY a.department_id, a.day, a.hires, a.distinct_ids
HAVING 28 * a.hires > 5 * coalesce(sum(b.hires), 0)
"""

REPORT_COVERAGE = """
SELECT year(timezone('UTC', datetime))::INT AS year, count(*) AS hires,
    count(*) FILTER (d = 0) AS no_department, count(*) FILTER (d > 0 AND j = 0) AS no_job,
    count(*) FILTER (d * j > 1) AS multiplied,
    sum(d)::BIGINT AS department_total, sum(d * j)::BIGINT AS quarterly_total
FROM (
    SELECT datetime,
        (SELECT count(*) FROM departments x WHERE x.id = h.department_id) AS d,
        (SELECT count(*) FROM jobs x WHERE x.id = h.job_id) AS j
    FROM hired_employees h
)
GROUP BY ALL
"""

REPORT_RESTATEMENT = f"""
WITH versions AS (
    SELECT {HIRE_COLUMNS}, true AS is_now FROM hired_employees
    UNION ALL
    SELECT {HIRE_COLUMNS}, false FROM hire_snapshots WHERE snapshot_id = '20220101T020000Z'
), {build_enriched_hires_cte("versions")}
SELECT department, job, quarter, count(*) FILTER (NOT is_now) AS count_then,
    count(*) FILTER (is_now) AS count_now, count_now - count_then AS difference
FROM pairings WHERE year = 2021
GROUP BY department, job, quarter HAVING count_now <> count_then
"""

QUARTERLY_REPORT_REFRESH = f"""
WITH {POSTED_HIRES},
all_hires AS (
    SELECT {HIRE_COLUMNS}, false AS is_added FROM hired_employees
    UNION ALL SELECT {HIRE_COLUMNS}, true FROM posted
), {build_enriched_hires_cte("all_hires")}
SELECT year, quarter, department, job, count(*) AS count, count(*) FILTER (is_added) AS added
FROM pairings GROUP BY ALL
"""

HIRING_MART = """
SELECT *,
    (SELECT min(department) FROM departments d WHERE d.id = h.department_id) AS department,
    (SELECT min(job) FROM jobs j WHERE j.id = h.job_id) AS job,
    year(timezone('UTC', datetime))::INT AS year, quarter(timezone('UTC', datetime))::INT AS quarter
FROM hired_employees h
"""
