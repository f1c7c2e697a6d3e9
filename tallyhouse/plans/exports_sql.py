"""DuckDB reference queries for testing the export jobs."""

CSV_WRITE = "SELECT * EXCLUDE (id) FROM orders_big"

JDBC_WRITE = "SELECT * FROM people_big"

SORTED_SALARY_EXPORT = """
    SELECT *, row_number() OVER (ORDER BY salary DESC NULLS LAST, id) AS place FROM people_big
"""
