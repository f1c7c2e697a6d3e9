"""DuckDB reference queries for testing the join jobs, written as explicit, unoptimized joins."""

from tallyhouse.plans.sales_sql import TOTAL_AMOUNT

SELF_JOIN_COUNT = (
    "SELECT count(*) AS total_pairs FROM people_big a JOIN people_big b USING (country)"
)

SELF_JOIN_SIZE_BY_KEY = " UNION ALL ".join(
    f"""
    SELECT '{key}' AS join_key, count(*) AS distinct_keys, coalesce(max(people), 0) AS largest_group,
           coalesce(sum(pairs), 0)::DECIMAL(38,0) AS total_pairs
    FROM (
        SELECT count(DISTINCT a.id) AS people, count(*) AS pairs
        FROM people_big a JOIN people_big b USING ({key}) GROUP BY {key}
    )
    """
    for key in ("country", "department", "country,department", "first_name,last_name")
)

JOIN_SKEW_REPORT = """
    SELECT *, (people_count::HUGEINT * order_count)::DECIMAL(38,0) AS joined_rows,
           people_count * order_count / sum(people_count * order_count) OVER () AS row_share
    FROM (SELECT country, count(*) AS people_count FROM people_big GROUP BY country)
    JOIN (SELECT country, count(*) AS order_count FROM orders_big GROUP BY country) USING (country)
"""

NAMESAKE_GROUPS = """
    SELECT a.id, first_name, last_name, country, a.salary, min(b.id) AS first_id, count(*) AS group_size
    FROM people_big a JOIN people_big b USING (first_name, last_name, country) GROUP BY ALL HAVING count(*) > 1
"""

NAMESAKE_PAIRS = """
    SELECT a.id AS id_a, b.id AS id_b, first_name, last_name, country, abs(a.salary::BIGINT - b.salary) AS salary_gap
    FROM people_big a JOIN people_big b USING (first_name, last_name, country) WHERE a.id < b.id
"""

BETTER_PAID_PEERS = """
    SELECT me.id, me.country, me.salary, count(peer.id) AS peer_count,
           CASE WHEN me.salary IS NOT NULL THEN count(*) FILTER (peer.salary > me.salary) END AS better_paid,
           avg(peer.salary) AS peer_avg_salary
    FROM people_big me LEFT JOIN people_big peer ON peer.country = me.country AND peer.id <> me.id
    GROUP BY me.id, me.country, me.salary
"""

CLOSE_SALARY_PAIRS = """
    WITH used AS (SELECT id, country, salary::BIGINT AS salary FROM people_big WHERE salary IS NOT NULL)
    SELECT country, count(*) FILTER (a.id = b.id) AS people_count,
           count(*) FILTER (a.id < b.id AND abs(a.salary - b.salary) <= 1000) AS close_pairs
    FROM used a JOIN used b USING (country) GROUP BY country
"""

COUNTRY_PAYROLL_AND_REVENUE = f"""
    SELECT coalesce(p.country, o.country) AS country, coalesce(people, 0) AS people_count, total_salary,
           coalesce(orders, 0) AS order_count, total_revenue
    FROM (SELECT country, count(*) AS people, sum(salary)::BIGINT AS total_salary FROM people_big GROUP BY ALL) p
    FULL JOIN (SELECT country, count(*) AS orders, {TOTAL_AMOUNT} AS total_revenue FROM orders_big GROUP BY ALL) o
        ON p.country IS NOT DISTINCT FROM o.country
"""

STAFF_PURCHASES = f"""
    SELECT customer_name, country, staff_count, count(*) AS order_count, {TOTAL_AMOUNT} AS total_spending
    FROM orders_big
    JOIN (
        SELECT first_name || ' ' || last_name AS customer_name, country, count(*) AS staff_count
        FROM people_big GROUP BY ALL
    ) USING (customer_name, country)
    GROUP BY ALL
"""

CATEGORY_PAIRS_BY_CUSTOMER = """
    WITH bought AS (
        SELECT customer_name, product_category, count(*) OVER (PARTITION BY product_category) AS buyers
        FROM orders_big WHERE customer_name IS NOT NULL AND product_category IS NOT NULL
        GROUP BY customer_name, product_category
    )
    SELECT a.product_category AS category_a, b.product_category AS category_b, count(*) AS customer_count,
           count(*) * (SELECT count(DISTINCT customer_name) FROM bought) / max(a.buyers * b.buyers) AS lift
    FROM bought a JOIN bought b USING (customer_name)
    WHERE a.product_category < b.product_category
    GROUP BY a.product_category, b.product_category
"""
