"""DuckDB reference queries for the tests: each stream's expected result after processing all input."""

from tallyhouse.plans.loading_sql import PARSED_ORDERS
from tallyhouse.plans.sales_sql import ORDER_BY_SPENDING, TOTAL_AMOUNT
from tallyhouse.plans.warehouse_sql import CURRENT_ORDERS, CURRENT_PEOPLE

STREAM_INGEST_ORDERS_CSV = (
    f"SELECT * EXCLUDE (line_text, reason) FROM ({PARSED_ORDERS}) WHERE reason IS NULL"
)

STREAM_REVENUE_BY_CATEGORY = f"""
    SELECT product_category, count(*) AS order_count, sum(quantity)::BIGINT AS total_quantity,
           max(price_per_unit) AS max_price, {TOTAL_AMOUNT} AS total_revenue
    FROM orders_big GROUP BY product_category
"""

STREAM_HOURLY_SALES = f"""
    SELECT date_trunc('hour', changed_at) AS hour_start, product_category, count(*) AS order_count,
           {TOTAL_AMOUNT} AS total_revenue
    FROM (SELECT DISTINCT * FROM order_changes WHERE op = 'I') GROUP BY ALL
"""

STREAM_SYNC_PEOPLE = CURRENT_PEOPLE

STREAM_TOP_CUSTOMERS = f"""
    SELECT (row_number() OVER ({ORDER_BY_SPENDING}))::INT AS place, *
    FROM (SELECT customer_name, {TOTAL_AMOUNT} AS total_spending FROM ({CURRENT_ORDERS}) GROUP BY customer_name)
    QUALIFY place <= 10
"""

STREAM_COUNTRY_PAIRS = f"""
    SELECT country, sum(people)::BIGINT AS cnt, CASE WHEN country IS NULL THEN 0 ELSE cnt * cnt END AS total_pairs,
           avg(department_mean) AS avg_salary
    FROM (
        SELECT country, count(*) AS people, avg(salary) AS department_mean
        FROM ({CURRENT_PEOPLE}) GROUP BY country, department
    )
    GROUP BY country
"""
