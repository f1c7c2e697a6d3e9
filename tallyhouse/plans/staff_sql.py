"""DuckDB reference queries for testing the staff reports."""

AVG_SALARY_BY_DEPARTMENT = (
    "SELECT department, avg(salary) AS avg_salary FROM people_big GROUP BY department"
)

# Round with integer arithmetic: as a double, an exact half cent may fall just below the rounding boundary.
DEPARTMENT_SALARY_REPORT = """
    SELECT department,
           sign(sum(salary)) * ((abs(sum(salary)) * 200 + count(salary)) // (2 * count(salary))) / 100
               AS avg_salary
    FROM people_big GROUP BY department ORDER BY department DESC NULLS LAST LIMIT 10
"""

TOTAL_SALARY_BY_DEPARTMENT = """
    SELECT department, sum(salary)::BIGINT AS total_salary FROM people_big GROUP BY department
"""

COUNT_BY_COUNTRY = "SELECT country, count(*) AS cnt FROM people_big GROUP BY country"

NESTED_AVG_SALARY = """
    SELECT country, avg(department_mean) AS avg_salary
    FROM (SELECT country, avg(salary) AS department_mean FROM people_big GROUP BY country, department)
    GROUP BY country
"""

TOP_COUNTRIES_BY_SALARY = f"{NESTED_AVG_SALARY} ORDER BY avg_salary DESC NULLS LAST, country NULLS LAST LIMIT 10"

TOP_SALARIES = "SELECT * FROM people_big ORDER BY salary DESC NULLS LAST, id LIMIT 10"

TOP_SALARIES_PER_DEPARTMENT = """
    SELECT *, (rank() OVER (PARTITION BY department ORDER BY salary DESC))::INT AS salary_rank
    FROM people_big WHERE salary IS NOT NULL QUALIFY salary_rank <= 10
"""

SALARY_BANDS = """
    SELECT id, department, salary, band[1] AS band_low, band[2] AS band_high,
           CASE WHEN salary < band[1] THEN 'below' WHEN salary > band[2] THEN 'above'
                WHEN salary IS NOT NULL THEN 'inside' END AS verdict
    FROM (
        SELECT *, CASE WHEN regexp_matches(department, 'Engineering|Platform') THEN [80000, 150000]
                       WHEN regexp_matches(department, 'Data|Analytics') THEN [85000, 160000]
                       WHEN regexp_matches(department, 'Support|Customer') THEN [50000, 90000]
                       ELSE [60000, 110000] END AS band
        FROM people_big
    )
"""

SALARY_PERCENTILES = """
    SELECT department, n AS salary_count, sorted[(n * 10 + 99) // 100] AS p10,
           sorted[(n * 50 + 99) // 100] AS p50, sorted[(n * 90 + 99) // 100] AS p90
    FROM (
        SELECT department, count(salary) AS n, list(salary ORDER BY salary NULLS LAST) AS sorted
        FROM people_big GROUP BY department
    )
"""

CLIPPED_DEPARTMENT_SALARY = """
    WITH RECURSIVE passes AS (
        SELECT department, 0 AS rounds, count(salary) AS at_first,
               coalesce(list(salary::HUGEINT) FILTER (salary IS NOT NULL), []) AS kept
        FROM people_big GROUP BY department
        UNION ALL
        SELECT department, rounds + 1, at_first, remaining
        FROM (
            SELECT *, [x FOR x IN kept IF (n * x - s) * (n * x - s) <= 9 * (n * q - s * s)] AS remaining
            FROM (SELECT *, len(kept) AS n, list_sum(kept) AS s, list_sum([x * x FOR x IN kept]) AS q FROM passes)
        )
        WHERE len(remaining) < n
    )
    SELECT department, len(kept) AS kept_count, at_first - len(kept) AS dropped_count, rounds,
           list_avg(kept) AS avg_salary
    FROM passes QUALIFY rounds = max(rounds) OVER (PARTITION BY department)
"""

GENDER_PAY_RATIO = """
    WITH used AS (SELECT * FROM people_big WHERE salary > 0 AND gender IN ('Female', 'Male')),
    ratios AS (
        SELECT country, grouping(department) = 1 AS is_overall,
               count(*) FILTER (gender = 'Female') AS females, count(*) FILTER (gender = 'Male') AS males,
               avg(salary) FILTER (gender = 'Female') / avg(salary) FILTER (gender = 'Male') AS ratio
        FROM used GROUP BY GROUPING SETS ((country), (country, department))
    )
    SELECT country, max(females) AS female_count, max(males) AS male_count,
           max(ratio) FILTER (is_overall) AS raw_ratio,
           count(ratio) FILTER (NOT is_overall) AS shared_departments,
           avg(ratio) FILTER (NOT is_overall) AS department_ratio
    FROM ratios GROUP BY country
"""

ADJUSTED_COUNTRY_SALARY = """
    WITH RECURSIVE sweeps AS (
        SELECT 0 AS sweep, country, department, salary, 0::DOUBLE AS level, 0::DOUBLE AS shift
        FROM people_big WHERE country IS NOT NULL AND department IS NOT NULL AND salary IS NOT NULL
        UNION ALL
        SELECT sweep + 1, country, department, salary, new_level,
               avg(salary - new_level) OVER (PARTITION BY department)
        FROM (SELECT *, avg(salary - shift) OVER (PARTITION BY country) AS new_level FROM sweeps WHERE sweep < 20)
    )
    SELECT country, count(*) AS people_count, avg(salary) AS avg_salary, max(level) AS adjusted_salary
    FROM sweeps WHERE sweep = 20 GROUP BY country
"""
