"""DuckDB reference queries for testing the sales reports."""

AMOUNT = "(price_per_unit::DECIMAL(21,2) * quantity)::DECIMAL(21,2)"
TOTAL_AMOUNT = f"sum({AMOUNT})::DECIMAL(31,2)"
SALES_METRICS = f"count(*) AS order_count, sum(quantity)::BIGINT AS total_quantity, {TOTAL_AMOUNT} AS total_revenue"
ORDER_BY_SPENDING = "ORDER BY total_spending DESC NULLS LAST, customer_name NULLS LAST"
CUSTOMER_SPENDING = f"SELECT customer_name, {TOTAL_AMOUNT} AS total_spending FROM orders_big GROUP BY customer_name"

LINE_AMOUNT = f"SELECT *, {AMOUNT} AS revenue FROM orders_big"

HIGHEST_PRICED_ORDER = (
    "SELECT * FROM orders_big ORDER BY price_per_unit DESC NULLS LAST, id LIMIT 1"
)

TOP_CATEGORIES_BY_QUANTITY = """
    SELECT product_category, sum(quantity)::BIGINT AS total_quantity FROM orders_big GROUP BY product_category
    ORDER BY total_quantity DESC NULLS LAST, product_category NULLS LAST LIMIT 3
"""

REVENUE_BY_CATEGORY = f"""
    SELECT product_category, {TOTAL_AMOUNT} AS total_revenue FROM orders_big GROUP BY product_category
    ORDER BY total_revenue DESC NULLS LAST, product_category NULLS LAST
"""

TOP_CUSTOMERS_BY_SPENDING = f"{CUSTOMER_SPENDING} {ORDER_BY_SPENDING} LIMIT 10"

TOP_CUSTOMERS_PER_COUNTRY = f"""
    SELECT country, (row_number() OVER (PARTITION BY country {ORDER_BY_SPENDING}))::INT AS place,
           customer_name, total_spending
    FROM (SELECT country, customer_name, {TOTAL_AMOUNT} AS total_spending FROM orders_big GROUP BY ALL)
    QUALIFY place <= 10
"""

CUSTOMER_SPENDING_RANKING = f"""
    SELECT *, row_number() OVER ranking AS place,
           (sum(total_spending) OVER ranking)::DECIMAL(38,2) AS running_spending
    FROM ({CUSTOMER_SPENDING}) WINDOW ranking AS ({ORDER_BY_SPENDING})
"""

PRICE_BANDS = """
    SELECT id, product_category, price_per_unit,
           coalesce(low_price, 10)::DECIMAL(10,2) AS band_low, coalesce(high_price, 500)::DECIMAL(10,2) AS band_high,
           CASE WHEN price_per_unit < band_low THEN 'below' WHEN price_per_unit > band_high THEN 'above'
                WHEN price_per_unit IS NOT NULL THEN 'inside' END AS verdict
    FROM orders_big LEFT JOIN price_ranges USING (product_category)
"""

REVENUE_SUBTOTALS = f"""
    SELECT ['country_category', 'country', 'category', 'all'][grouping(country, product_category) + 1] AS grain,
           country, product_category, count(*) AS order_count, count(DISTINCT customer_name) AS customer_count,
           {TOTAL_AMOUNT} AS total_revenue
    FROM orders_big GROUP BY CUBE (country, product_category)
"""

MONTHLY_CATEGORY_REVENUE = f"""
    WITH months AS (
        SELECT product_category, date_trunc('month', order_date)::DATE AS month_start, {TOTAL_AMOUNT} AS total_revenue
        FROM orders_big WHERE order_date IS NOT NULL GROUP BY ALL
    )
    SELECT m.*, before.total_revenue AS previous_month_revenue, year_ago.total_revenue AS previous_year_revenue
    FROM months m
    LEFT JOIN months before ON before.product_category IS NOT DISTINCT FROM m.product_category
        AND before.month_start = m.month_start - INTERVAL 1 MONTH
    LEFT JOIN months year_ago ON year_ago.product_category IS NOT DISTINCT FROM m.product_category
        AND year_ago.month_start = m.month_start - INTERVAL 12 MONTH
"""

CUSTOMER_COHORTS = f"""
    WITH dated AS (
        SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY customer_name))::DATE AS cohort_month
        FROM orders_big WHERE customer_name IS NOT NULL AND order_date IS NOT NULL
    ),
    cohorts AS (SELECT cohort_month, count(DISTINCT customer_name) AS cohort_size FROM dated GROUP BY ALL)
    SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS months_since,
           count(DISTINCT customer_name) AS customer_count, cohort_size, {TOTAL_AMOUNT} AS total_spending
    FROM dated JOIN cohorts USING (cohort_month) GROUP BY ALL
"""
