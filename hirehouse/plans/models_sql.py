"""DuckDB SQL equivalents of the ``plans.models`` jobs with exact results, using their defaults."""

from hirehouse.plans.shared_sql import build_dated_hires_cte

QUARTER_SERIES = f"""{build_dated_hires_cte()},
numbered AS (
    SELECT department_id, 4 * (year - 2017) + quarter - 1 AS x, 1 AS hire
    FROM dated WHERE department_id IS NOT NULL AND year BETWEEN 2017 AND 2022
),
series AS (
    SELECT department_id, x, (x % 4 + 1)::INT AS quarter, count(hire) AS y
    FROM (SELECT *, unnest(range(24)) AS x FROM (SELECT DISTINCT department_id FROM numbered))
    LEFT JOIN numbered USING (department_id, x) GROUP BY ALL
)"""

HIRING_TREND_FIT = f"""
WITH {QUARTER_SERIES}
SELECT department_id, sum(y)::BIGINT AS hires, regr_slope(y, x) AS slope,
    regr_intercept(y, x) AS intercept, CASE WHEN min(y) < max(y) THEN regr_r2(y, x) END AS r_squared
FROM series GROUP BY department_id
"""

HIRING_FORECAST = f"""
WITH {QUARTER_SERIES},
seasons AS (
    SELECT department_id, quarter, avg(x) AS mean_x, avg(y) AS mean_y, regr_slope(y, x) AS slope
    FROM series WHERE x < 20 GROUP BY ALL
)
SELECT department_id, quarter, y AS actual,
    greatest(0, mean_y + avg(slope) OVER department * (x - mean_x)) AS forecast
FROM series JOIN seasons USING (department_id, quarter) WHERE x >= 20
WINDOW department AS (PARTITION BY department_id)
QUALIFY sum(mean_y) OVER department > 0
"""

SUGGEST_MISSING_DEPARTMENT = """
WITH marked AS (
    SELECT *, coalesce(
        department_id IS NOT NULL AND datetime < TIMESTAMPTZ '2022-01-01 00:00:00Z', false
    ) AS teaches
    FROM hired_employees
),
by_job AS (
    SELECT job_id, department_id AS best, n / sum(n) OVER (PARTITION BY job_id) AS share
    FROM (SELECT job_id, department_id, count(*) AS n FROM marked WHERE teaches GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY n DESC, department_id) = 1
),
overall AS (
    SELECT department_id AS best, count(*) / sum(count(*)) OVER () AS share
    FROM marked WHERE teaches GROUP BY department_id ORDER BY share DESC, best LIMIT 1
)
SELECT id, datetime, job_id, department_id,
    coalesce(best, (SELECT best FROM overall)) AS suggested_id,
    coalesce(share, (SELECT share FROM overall)) AS confidence
FROM marked LEFT JOIN by_job USING (job_id) WHERE NOT teaches
"""
