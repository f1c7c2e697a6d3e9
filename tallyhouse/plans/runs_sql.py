"""DuckDB reference queries for testing the end-to-end pipelines, composed from the individual report queries."""

from tallyhouse.plans import joins_sql, loading_sql, sales_sql, staff_sql

SQL_OVER_VIEW = "SELECT country, department, count(*) AS cnt, avg(salary) AS avg_salary FROM people_big GROUP BY ALL"

PEOPLE_REPORT_RUN = f"""
    SELECT report, place::INT AS place, label, total, avg_salary
    FROM (
        SELECT 'rows', 1, NULL, count(*), NULL FROM people_big
        UNION ALL
        SELECT 'department', row_number() OVER (ORDER BY department DESC NULLS LAST), department, NULL, avg_salary
        FROM ({staff_sql.DEPARTMENT_SALARY_REPORT})
        UNION ALL
        SELECT 'country', row_number() OVER (ORDER BY avg_salary DESC NULLS LAST, country NULLS LAST),
               country, NULL, avg_salary
        FROM ({staff_sql.TOP_COUNTRIES_BY_SALARY})
        UNION ALL
        SELECT 'salary', row_number() OVER (ORDER BY salary DESC NULLS LAST, id), id::VARCHAR, salary, NULL
        FROM ({staff_sql.TOP_SALARIES})
        UNION ALL
        SELECT 'pairs', 1, NULL, total_pairs, NULL FROM ({joins_sql.SELF_JOIN_COUNT})
    ) AS reports (report, place, label, total, avg_salary)
"""


def _build_sales_reports_sql(order_label: str) -> str:
    return f"""
        SELECT report, label, figure::DECIMAL(31,2) AS figure
        FROM (
            SELECT 'rows', NULL, count(*) FROM orders_big
            UNION ALL SELECT 'price', {order_label}, price_per_unit FROM ({sales_sql.HIGHEST_PRICED_ORDER})
            UNION ALL SELECT 'quantity', * FROM ({sales_sql.TOP_CATEGORIES_BY_QUANTITY})
            UNION ALL SELECT 'revenue', * FROM ({sales_sql.REVENUE_BY_CATEGORY})
            UNION ALL SELECT 'spending', * FROM ({sales_sql.TOP_CUSTOMERS_BY_SPENDING})
        ) AS reports (report, label, figure)
    """


ORDERS_REPORT_RUN = f"""
    SELECT report,
           (row_number() OVER (PARTITION BY report ORDER BY figure DESC NULLS LAST, label NULLS LAST))::INT AS place,
           label, figure
    FROM ({_build_sales_reports_sql("id::VARCHAR")})
"""

PEOPLE_FILES_TO_REPORTS = f"""
    WITH people_big AS ({loading_sql.LOAD_PEOPLE_CSV})
    SELECT 'rows' AS report, NULL AS label, count(*)::DOUBLE AS figure FROM people_big
    UNION ALL SELECT 'department', * FROM ({staff_sql.AVG_SALARY_BY_DEPARTMENT})
    UNION ALL SELECT 'country', * FROM ({staff_sql.NESTED_AVG_SALARY})
    UNION ALL SELECT 'salary', id::VARCHAR, salary FROM ({staff_sql.TOP_SALARIES})
"""

ORDERS_FILES_TO_REPORTS = f"""
    WITH orders_big AS ({loading_sql.LOADED_ORDERS_WITH_ORIGIN})
    {_build_sales_reports_sql("file_name || ':' || line_no")}
"""

PEOPLE_CSV_HANDOVER = """
    SELECT * REPLACE (row_number() OVER (ORDER BY id) AS id, NULL::VARCHAR AS gender) FROM people_big
"""
