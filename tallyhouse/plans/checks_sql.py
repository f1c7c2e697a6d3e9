"""DuckDB reference queries for testing the data quality checks."""

from tallyhouse.plans.sales_sql import AMOUNT
from tallyhouse.schemas import ORDERS, PEOPLE

ROW_COUNT = """
    SELECT 'people_big' AS table_name, count(*) AS row_count FROM people_big
    UNION ALL SELECT 'orders_big', count(*) FROM orders_big
"""

PREVIEW_ROWS = "SELECT * FROM people_big ORDER BY id LIMIT 10"

COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT '{table.name}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count(v) AS null_count, count(DISTINCT v) AS distinct_count,
           coalesce(max(alike), 0) AS top_count,
           max(CASE WHEN typeof(v) = 'VARCHAR' THEN length(v::VARCHAR) END)::INT AS max_length
    FROM (SELECT {column} AS v, count({column}) OVER (PARTITION BY {column}) AS alike FROM {table.name})
    """ for table in (PEOPLE, ORDERS) for column in table.columns)

PRIMARY_KEY_VIOLATIONS = """
    SELECT id, CASE WHEN id IS NULL THEN 'null' ELSE 'duplicate' END AS problem, count(*) AS row_count,
           count(DISTINCT (first_name, last_name, gender, department, salary, country)) AS distinct_rows
    FROM people_replica GROUP BY id HAVING id IS NULL OR count(*) > 1
"""

_CHANGED_COLUMNS = ", ".join(
    f"CASE WHEN bool_or(p.{column} IS DISTINCT FROM r.{column}) THEN '{column}' END"
    for column in PEOPLE.record.names
)

RECONCILE_REPLICA = f"""
    WITH ids AS (
        SELECT id, count(p.id) > 0 AS in_source, count(r.present) AS replica_rows,
               concat_ws(',', {_CHANGED_COLUMNS}) AS changed
        FROM people_big p FULL JOIN (SELECT *, true AS present FROM people_replica) r USING (id) GROUP BY id
    )
    SELECT id,
           CASE WHEN replica_rows = 0 THEN 'missing' WHEN NOT in_source THEN 'extra'
                WHEN changed <> '' THEN 'changed' WHEN replica_rows > 1 THEN 'repeated' END AS problem,
           replica_rows, CASE WHEN problem = 'changed' THEN changed END AS changed_columns
    FROM ids WHERE problem IS NOT NULL
"""

REPEATED_ORDERS = f"""
    SELECT id, min(id) OVER (PARTITION BY {", ".join(ORDERS.record.names)}) AS first_id, {AMOUNT} AS excess_revenue
    FROM orders_big QUALIFY id > first_id
"""


def _build_drift_sql(column: str, distance_sql: str) -> str:
    return f"""(
        WITH counts AS (
            SELECT v, count(*) FILTER (NOT is_new) AS a, count(*) FILTER (is_new) AS b
            FROM (
                SELECT {column} AS v, false AS is_new FROM orders_big
                UNION ALL SELECT {column}, true FROM (SELECT DISTINCT * FROM order_changes WHERE op = 'I')
            )
            GROUP BY v
        ),
        shares AS (
            SELECT v, a / nullif(sum(a) OVER (), 0) - b / nullif(sum(b) OVER (), 0) AS excess
            FROM counts WHERE v IS NOT NULL
        )
        SELECT '{column}' AS column_name, sum(a * (v IS NULL)::INT) / nullif(sum(a), 0) AS stored_null_share,
               sum(b * (v IS NULL)::INT) / nullif(sum(b), 0) AS new_null_share,
               (SELECT {distance_sql} FROM (SELECT excess, sum(excess) OVER (ORDER BY v) AS gap FROM shares)) AS distance
        FROM counts
    )"""


ORDER_DRIFT = " UNION ALL ".join(
    [
        _build_drift_sql(column, "sum(abs(excess)) / 2")
        for column in ("product_category", "country")
    ]
    + [
        _build_drift_sql(column, "max(abs(gap))")
        for column in ("quantity", "price_per_unit")
    ]
)


def _build_staff_metrics_sql(table: str) -> str:
    return f"""
        SELECT 'rows' AS report, NULL::VARCHAR AS label, count(*)::DOUBLE AS figure FROM {table}
        UNION ALL SELECT 'department', department, avg(salary) FROM {table} GROUP BY department
        UNION ALL SELECT 'country', country, avg(mean)
        FROM (SELECT country, avg(salary) AS mean FROM {table} GROUP BY country, department) GROUP BY country
        UNION ALL SELECT 'salary', (row_number() OVER (ORDER BY salary DESC))::VARCHAR, salary
        FROM (SELECT salary FROM {table} WHERE salary IS NOT NULL ORDER BY salary DESC LIMIT 10)
    """


CROSS_CHECK_REPORTS = f"""
    SELECT coalesce(d.report, c.report) AS report, coalesce(d.label, c.label) AS label,
           d.figure AS database_figure, c.figure AS copy_figure,
           CASE WHEN c.report IS NULL THEN 'missing' WHEN d.report IS NULL THEN 'extra'
                WHEN coalesce(d.figure, c.figure) IS NULL OR abs(d.figure - c.figure) < 0.005 THEN 'same'
                ELSE 'differs' END AS verdict
    FROM ({_build_staff_metrics_sql("people_big")}) d FULL JOIN ({_build_staff_metrics_sql("people_replica")}) c
    ON d.report = c.report AND d.label IS NOT DISTINCT FROM c.label
"""
