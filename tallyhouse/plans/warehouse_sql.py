"""DuckDB reference queries for testing the warehouse jobs by fully recomputing results from the source tables."""

from tallyhouse.plans.joins_sql import SELF_JOIN_COUNT
from tallyhouse.plans.sales_sql import SALES_METRICS, TOTAL_AMOUNT


def _apply_changes_sql(table: str, change_feed: str) -> str:
    return f"""
        SELECT *, NULL::BIGINT AS last_change_id FROM {table} ANTI JOIN {change_feed} USING (id)
        UNION ALL
        SELECT * EXCLUDE (change_id, op, changed_at, batch_no), change_id FROM {change_feed}
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY change_id DESC) = 1 AND op <> 'D'
    """


CURRENT_PEOPLE = _apply_changes_sql("people_big", "people_changes")
CURRENT_ORDERS = _apply_changes_sql("orders_big", "order_changes")

WAREHOUSE_SNAPSHOT = f"""
    SELECT 'people_big' AS table_name, country, count(*) AS row_count, min(id) AS min_id, max(id) AS max_id,
           sum(salary)::DECIMAL(31,2) AS total
    FROM people_big GROUP BY country
    UNION ALL
    SELECT 'orders_big', country, count(*), min(id), max(id), {TOTAL_AMOUNT} FROM orders_big GROUP BY country
"""

PARTITIONED_TABLE = "SELECT * FROM people_big"

BUCKETED_SELF_JOIN = """
    SELECT country, count(*) AS total_pairs,
           count(*) FILTER (a.department <> b.department) AS cross_department_pairs
    FROM people_big a JOIN people_big b USING (country) GROUP BY country
"""

CACHED_REPORTS = " UNION ALL ".join(
    f"SELECT '{column}' AS report, {column} AS label, {SALES_METRICS} FROM orders_big GROUP BY {column}"
    for column in ("product_category", "country", "customer_name")
)

PRECOMPUTED_SUMMARY = f"""
    SELECT 'department' AS report, department AS label, sum(salary)::BIGINT AS total, avg(salary) AS avg_salary
    FROM people_big GROUP BY department
    UNION ALL
    SELECT 'country', country, sum(people)::BIGINT, avg(department_mean)
    FROM (
        SELECT country, count(*) AS people, avg(salary) AS department_mean
        FROM people_big GROUP BY country, department
    )
    GROUP BY country
    UNION ALL
    SELECT 'pairs', NULL, total_pairs, NULL FROM ({SELF_JOIN_COUNT})
"""

MERGE_ORDER_CHANGES = f"SELECT * EXCLUDE (last_change_id) FROM ({CURRENT_ORDERS})"

REFRESH_SALES_SUMMARY = f"SELECT order_date, product_category, {SALES_METRICS} FROM ({CURRENT_ORDERS}) GROUP BY ALL"

_PEOPLE_VERSIONS_CTE = """
    WITH steps AS (
        SELECT id, NULL AS change_id, NULL AS changed_at,
               {department: department, salary: salary, country: country} AS v
        FROM people_big
        UNION ALL
        SELECT DISTINCT id, change_id, changed_at,
               CASE WHEN op <> 'D' THEN {department: department, salary: salary, country: country} END
        FROM people_changes
    ),
    turns AS (
        SELECT * FROM steps QUALIFY v IS DISTINCT FROM lag(v) OVER (PARTITION BY id ORDER BY change_id NULLS FIRST)
    )
"""

PEOPLE_HISTORY = f"""
    {_PEOPLE_VERSIONS_CTE}
    SELECT id, (count(v) OVER life)::INT AS version_no, v.department, v.salary, v.country,
           changed_at AS valid_from, lead(changed_at) OVER life AS valid_to
    FROM turns WINDOW life AS (PARTITION BY id ORDER BY change_id NULLS FIRST) QUALIFY v IS NOT NULL
"""

PAYROLL_AS_OF = f"""
    {_PEOPLE_VERSIONS_CTE}
    SELECT as_of, v.department, count(*) AS people_count, sum(v.salary)::BIGINT AS total_salary
    FROM (
        SELECT as_of, v FROM turns, range(TIMESTAMP '2026-01-01 12:00', TIMESTAMP '2026-02-01', INTERVAL 7 DAY) m(as_of)
        WHERE changed_at IS NULL OR changed_at <= as_of
        QUALIFY row_number() OVER (PARTITION BY as_of, id ORDER BY change_id DESC NULLS LAST) = 1
    )
    WHERE v IS NOT NULL GROUP BY ALL
"""

STAFF_MOVEMENTS = f"""
    SELECT CASE WHEN b.id IS NULL THEN 'hired' WHEN a.id IS NULL THEN 'left'
                WHEN a.department IS DISTINCT FROM b.department THEN 'moved' ELSE 'stayed' END AS movement,
           b.department AS from_department, a.department AS to_department, count(*) AS people_count,
           sum(b.salary)::BIGINT AS salary_before, sum(a.salary)::BIGINT AS salary_after
    FROM people_big b FULL JOIN ({CURRENT_PEOPLE}) a ON a.id = b.id GROUP BY ALL
"""


def _dimension_join_sql(natural_key: str, surrogate_key: str) -> str:
    return f"""
        LEFT JOIN (
            SELECT {natural_key}, row_number() OVER (ORDER BY min(place)) AS {surrogate_key}
            FROM (
                SELECT {natural_key}, [0, 0, id] AS place FROM orders_big
                UNION ALL SELECT {natural_key}, [1, batch_no, change_id] FROM order_changes WHERE op <> 'D'
            )
            WHERE {natural_key} IS NOT NULL GROUP BY {natural_key}
        ) USING ({natural_key})
    """


SALES_STAR_SCHEMA = f"""
    SELECT id, customer_key, customer_name, category_key, product_category, country_key, country,
           quantity, price_per_unit, order_date
    FROM ({CURRENT_ORDERS})
    {_dimension_join_sql("customer_name", "customer_key")}
    {_dimension_join_sql("product_category", "category_key")}
    {_dimension_join_sql("country", "country_key")}
"""
