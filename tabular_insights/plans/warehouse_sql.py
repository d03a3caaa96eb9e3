"""Reference SQL (DuckDB dialect) stating what the warehouse queries return.

Each constant is a self-contained query over the raw staging tables,
registered as views under their table names.  The test suite runs them in
DuckDB and compares the answers with the Spark jobs.  Queries whose output
depends on an arbitrary choice (the fact's order keys) have no entry.
"""

_LOADED_CUSTOMERS = """
loaded_customers AS (
    SELECT customer_id, customer_name, segment, country, city, state, postal_code, region,
           CASE WHEN trim(age) = '' THEN NULL ELSE TRY_CAST(trim(age) AS INTEGER) END AS age
    FROM stg_customers
    WHERE age IS NULL OR trim(age) = ''
       OR (regexp_full_match(trim(age), '[+-]?[0-9]+') AND TRY_CAST(trim(age) AS INTEGER) IS NOT NULL)
)"""

_DIMENSIONS = _LOADED_CUSTOMERS + """,
customer_dim AS (
    SELECT CAST(row_number() OVER (ORDER BY customer_id NULLS FIRST, customer_name NULLS FIRST,
               segment NULLS FIRST, country NULLS FIRST, city NULLS FIRST, state NULLS FIRST,
               postal_code NULLS FIRST, region NULLS FIRST, age NULLS FIRST) AS BIGINT) AS customer_key, *
    FROM (SELECT DISTINCT * FROM loaded_customers)
),
product_dim AS (
    SELECT CAST(row_number() OVER (ORDER BY product_id NULLS FIRST, category NULLS FIRST,
               sub_category NULLS FIRST, product_name NULLS FIRST) AS BIGINT) AS product_key, *
    FROM (SELECT DISTINCT product_id, category, sub_category, product_name FROM stg_products)
),
fact AS (
    SELECT o.order_id, COALESCE(c.customer_key, -1) AS customer_key,
           COALESCE(p.product_key, -1) AS product_key, o.sales, o.quantity, o.discount,
           o.profit, o.order_status, o.order_date
    FROM stg_orders o
    LEFT JOIN customer_dim c ON o.customer_id = c.customer_id
    LEFT JOIN product_dim p ON o.product_id = p.product_id
)"""

LOADED_CUSTOMERS_SQL = "WITH" + _LOADED_CUSTOMERS + " SELECT * FROM loaded_customers"

_YMD = "'[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?'"

LOADED_DATES_SQL = f"""
SELECT TRY_CAST(substr(order_date, 1, 10) AS DATE) AS order_date,
       CASE WHEN ship_date IS NULL OR trim(ship_date) = '' THEN NULL
            ELSE TRY_CAST(substr(ship_date, 1, 10) AS DATE) END AS ship_date,
       year, quarter, month, day
FROM stg_dates
WHERE regexp_full_match(order_date, {_YMD})
  AND TRY_CAST(substr(order_date, 1, 10) AS DATE) IS NOT NULL
  AND (ship_date IS NULL OR trim(ship_date) = ''
       OR (regexp_full_match(ship_date, {_YMD}) AND TRY_CAST(substr(ship_date, 1, 10) AS DATE) IS NOT NULL))
"""

STAGING_LOAD_SUMMARY_SQL = "WITH" + _LOADED_CUSTOMERS + f""",
loaded_dates AS ({LOADED_DATES_SQL})
SELECT 'stg_customers' AS table_name, (SELECT COUNT(*) FROM stg_customers) AS rows_read,
       (SELECT COUNT(*) FROM loaded_customers) AS rows_loaded,
       (SELECT COUNT(*) FROM stg_customers) - (SELECT COUNT(*) FROM loaded_customers) AS rows_rejected
UNION ALL
SELECT 'stg_products', (SELECT COUNT(*) FROM stg_products), (SELECT COUNT(*) FROM stg_products), 0
UNION ALL
SELECT 'stg_dates', (SELECT COUNT(*) FROM stg_dates), (SELECT COUNT(*) FROM loaded_dates),
       (SELECT COUNT(*) FROM stg_dates) - (SELECT COUNT(*) FROM loaded_dates)
UNION ALL
SELECT 'stg_orders', (SELECT COUNT(*) FROM stg_orders), (SELECT COUNT(*) FROM stg_orders), 0
"""

CUSTOMER_DIMENSION_SQL = "WITH" + _DIMENSIONS + " SELECT * FROM customer_dim"

PRODUCT_DIMENSION_SQL = "WITH" + _DIMENSIONS + " SELECT * FROM product_dim"

DATE_DIMENSION_SQL = """
SELECT CAST(row_number() OVER (ORDER BY order_date NULLS FIRST, ship_date NULLS FIRST) AS BIGINT) AS date_key,
       order_date, ship_date,
       CAST(year(order_date) AS INTEGER) AS year, CAST(quarter(order_date) AS INTEGER) AS quarter,
       CAST(month(order_date) AS INTEGER) AS month, CAST(day(order_date) AS INTEGER) AS day
FROM (SELECT DISTINCT order_date, ship_date FROM stg_orders)
"""

REVENUE_BY_CATEGORY_SQL = "WITH" + _DIMENSIONS + """
SELECT p.category, SUM(f.sales) AS total_revenue
FROM fact f JOIN product_dim p ON f.product_key = p.product_key
GROUP BY p.category
ORDER BY total_revenue DESC, p.category NULLS FIRST
"""

TOP_SPENDERS_SQL = "WITH" + _DIMENSIONS + """
SELECT c.customer_name, SUM(f.sales) AS total_spent
FROM fact f JOIN customer_dim c ON f.customer_key = c.customer_key
GROUP BY c.customer_name
ORDER BY total_spent DESC, c.customer_name NULLS FIRST
LIMIT 8
"""

QUARTERLY_REVENUE_SQL = "WITH" + _DIMENSIONS + """
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(quarter(order_date) AS INTEGER) AS quarter,
       SUM(sales) AS quarterly_revenue
FROM fact
GROUP BY 1, 2
ORDER BY 1 NULLS LAST, 2 NULLS LAST
"""

SEGMENT_PERFORMANCE_SQL = "WITH" + _DIMENSIONS + """
SELECT c.segment, SUM(f.sales) AS total_sales, AVG(f.profit) AS avg_profit
FROM fact f JOIN customer_dim c ON f.customer_key = c.customer_key
GROUP BY c.segment
ORDER BY total_sales DESC
"""

PROFITABLE_PRODUCTS_SQL = "WITH" + _DIMENSIONS + """
SELECT p.product_name, SUM(f.profit) AS total_profit
FROM fact f JOIN product_dim p ON f.product_key = p.product_key
GROUP BY p.product_name
ORDER BY total_profit DESC, p.product_name NULLS LAST
LIMIT 15
"""

SALES_BY_REGION_SQL = "WITH" + _DIMENSIONS + """
SELECT c.region, SUM(f.sales) AS total_sales
FROM fact f JOIN customer_dim c ON f.customer_key = c.customer_key
GROUP BY c.region
ORDER BY total_sales DESC
"""

def _day(column: str) -> str:
    return f"""COALESCE(CASE WHEN regexp_full_match({column}, {_YMD})
                     THEN CAST(TRY_CAST(substr({column}, 1, 10) AS DATE) AS VARCHAR) END, {column})"""


def _pk(table: str, key: str, source: str) -> str:
    return f"""
SELECT '{table}' AS table_name, '{key}' AS column_name, 'null' AS "check",
       (SELECT COUNT(*) FROM {source} WHERE {key} IS NULL) AS violations
UNION ALL
SELECT '{table}', '{key}', 'repeated',
       (SELECT COUNT(*) FROM (SELECT {key} FROM {source} WHERE {key} IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1))
UNION ALL
SELECT '{table}', '{key}', 'conflicting',
       (SELECT COUNT(*) FROM (SELECT {key} FROM (SELECT DISTINCT * FROM {source})
                              WHERE {key} IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1))"""


def _fk(column: str, ref_table: str, ref_key: str) -> str:
    return f"""
SELECT 'stg_orders', '{column}', 'null', (SELECT COUNT(*) FROM stg_orders WHERE {column} IS NULL)
UNION ALL
SELECT 'stg_orders', '{column}', 'orphan',
       (SELECT COUNT(*) FROM stg_orders o WHERE o.{column} IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM {ref_table} r WHERE r.{ref_key} = o.{column}))"""


WAREHOUSE_KEY_AUDIT_SQL = (
    f"WITH dates_by_day AS (SELECT * REPLACE ({_day('order_date')} AS order_date, {_day('ship_date')} AS ship_date) FROM stg_dates) "
    + " UNION ALL ".join([
        _pk("stg_customers", "customer_id", "stg_customers"),
        _pk("stg_products", "product_id", "stg_products"),
        _pk("stg_dates", "order_date", "dates_by_day"),
        _pk("stg_orders", "order_id", "stg_orders"),
        _fk("customer_id", "stg_customers", "customer_id"),
        _fk("product_id", "stg_products", "product_id"),
    ])
)

WIDE_SALES_SQL = "WITH" + _DIMENSIONS + """,
customers AS (SELECT DISTINCT ON (customer_id) * FROM customer_dim ORDER BY customer_id, customer_key),
products AS (SELECT DISTINCT ON (product_id) * FROM product_dim ORDER BY product_id, product_key)
SELECT o.order_id, o.order_date, o.order_status, o.customer_id, COALESCE(c.customer_key, -1) AS customer_key,
       c.customer_name, c.segment, c.region, o.product_id, COALESCE(p.product_key, -1) AS product_key,
       p.category, p.sub_category, p.product_name, o.sales, o.quantity, o.discount, o.profit
FROM stg_orders o
LEFT JOIN customers c ON o.customer_id = c.customer_id
LEFT JOIN products p ON o.product_id = p.product_id"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH items AS (SELECT DISTINCT order_id, product_id FROM stg_orders WHERE product_id IS NOT NULL),
orders AS (SELECT product_id, COUNT(*) AS orders FROM items GROUP BY product_id)
SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS orders_together,
       any_value(x.orders) AS orders_a, any_value(y.orders) AS orders_b,
       COUNT(*)::DOUBLE * (SELECT COUNT(DISTINCT order_id) FROM items) / (any_value(x.orders)::DOUBLE * any_value(y.orders)) AS lift
FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN orders x ON x.product_id = a.product_id JOIN orders y ON y.product_id = b.product_id
GROUP BY a.product_id, b.product_id"""
