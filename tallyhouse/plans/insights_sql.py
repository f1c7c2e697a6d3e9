"""Brute-force DuckDB reference queries for testing the insight jobs that have a unique correct result."""

DEMAND_FORECAST = """
    WITH sold AS (
        SELECT product_category, order_date - DATE '1970-01-01' AS day, sum(quantity) AS units
        FROM orders_big WHERE order_date IS NOT NULL AND quantity IS NOT NULL GROUP BY ALL
    ),
    calendar AS (
        SELECT product_category, unnest(range(first_day, last_day + 29)) AS day, last_day
        FROM (SELECT DISTINCT product_category, min(day) OVER () AS first_day, max(day) OVER () AS last_day FROM sold)
        WHERE last_day - first_day >= 13
    ),
    centered AS (
        SELECT c.*, c.day <= last_day AS is_history, coalesce(units, 0) AS y,
               c.day - avg(c.day) FILTER (c.day <= last_day) OVER weekday AS x,
               avg(coalesce(units, 0)) FILTER (c.day <= last_day) OVER weekday AS level
        FROM calendar c
        LEFT JOIN sold s ON s.product_category IS NOT DISTINCT FROM c.product_category AND s.day = c.day
        WINDOW weekday AS (PARTITION BY c.product_category, (c.day % 7 + 7) % 7)
    )
    SELECT product_category, DATE '1970-01-01' + day::INT AS forecast_date,
           level + x * sum(x * y) FILTER (is_history) OVER category / sum(x * x) FILTER (is_history) OVER category
               AS predicted_units
    FROM centered WINDOW category AS (PARTITION BY product_category) QUALIFY NOT is_history
"""
