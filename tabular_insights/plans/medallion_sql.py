"""Reference SQL (DuckDB dialect) stating what the medallion queries return.

Each constant reads the raw ``sales_feed`` view and spells the whole chain
(bronze numbering, the ordered silver repairs, the gold aggregates) as plain
SQL with ordinary windows.  The test suite compares the Spark jobs with it.
"""

_NUMERAL = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"


def _number(c: str) -> str:
    stripped = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
    return f"CASE WHEN regexp_full_match({stripped}, {_NUMERAL}) THEN TRY_CAST({stripped} AS DOUBLE) END"


def _canonical(c: str, synonyms: dict) -> str:
    norm = f"lower(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'))"
    cases = " ".join(f"WHEN {norm} = '{k}' THEN '{v}'" for k, v in synonyms.items())
    return f"CASE {cases} ELSE {norm} END"


_PAYMENT = {"credit_card": "credit", "cod": "cash", "paypal": "wallet", "apple pay": "wallet"}
_CATEGORY = {"food & snacks": "snacks", "food - snacks": "snacks", "electrnics": "electronics"}

_MDY = "CASE WHEN regexp_full_match(purchase_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') " \
       "THEN CAST(try_strptime(purchase_date, '%m/%d/%Y') AS DATE) END"

_BRONZE = f"""
lines AS (SELECT DISTINCT ON (landing_file, line_no) * FROM sales_feed),
bronze AS (
    SELECT CAST(row_number() OVER (ORDER BY landed_at, landing_file, line_no) AS BIGINT) AS order_id,
           id AS cust_id, first_name, last_name, gender, email, product_id, product_name,
           product_category, product_price, quantity_sold, {_MDY} AS purchase_date,
           delivery_period, payment_method, shipping_address, total_price
    FROM lines
)"""


def _fill(c: str, key: str) -> str:
    return (
        f"CASE WHEN {key} IS NULL THEN {c} ELSE COALESCE("
        f"last_value({c} IGNORE NULLS) OVER (PARTITION BY {key} ORDER BY order_id "
        f"ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), "
        f"first_value({c} IGNORE NULLS) OVER (PARTITION BY {key} ORDER BY order_id "
        f"ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) END AS {c}"
    )


def _mean(c: str) -> str:
    return (f"COALESCE({c}, CASE WHEN product_name IS NOT NULL THEN "
            f"AVG({c}) OVER (PARTITION BY product_name) END) AS {c}")


_REQUIRED = ["cust_id", "first_name", "last_name", "gender", "email", "product_id", "product_name",
             "product_category", "product_price", "quantity_sold", "purchase_date", "delivery_period",
             "payment_method", "shipping_address", "total_price"]

_SILVER = _BRONZE + f""",
coerced AS (
    SELECT * REPLACE ({_number('product_price')} AS product_price, {_number('total_price')} AS total_price,
                      {_number('delivery_period')} AS delivery_period)
    FROM bronze
),
imputed AS (SELECT * REPLACE ({_mean('product_price')}, {_mean('delivery_period')}) FROM coerced),
kept AS (
    SELECT * REPLACE (TRY_CAST(trunc(delivery_period) AS INTEGER) AS delivery_period,
                      COALESCE(total_price, product_price * quantity_sold) AS total_price)
    FROM imputed WHERE delivery_period IS NOT NULL
),
by_customer AS (
    SELECT * REPLACE ({_fill('first_name', 'cust_id')}, {_fill('last_name', 'cust_id')},
                      {_fill('gender', 'cust_id')}, {_fill('email', 'cust_id')})
    FROM kept
),
by_product AS (
    SELECT * REPLACE ({_fill('product_name', 'product_id')}, {_fill('product_category', 'product_id')})
    FROM by_customer
),
silver AS (
    SELECT order_id, cust_id, first_name, last_name, gender, email, product_id, product_name,
           {_canonical('product_category', _CATEGORY)} AS product_category,
           product_price, quantity_sold, purchase_date, delivery_period,
           {_canonical('payment_method', _PAYMENT)} AS payment_method,
           shipping_address, total_price,
           CAST(purchase_date + delivery_period AS DATE) AS delivery_date
    FROM by_product
    WHERE {' AND '.join(c + ' IS NOT NULL' for c in _REQUIRED)}
)"""

BRONZE_SQL = "WITH" + _BRONZE + " SELECT * FROM bronze"

SILVER_SQL = "WITH" + _SILVER + " SELECT * FROM silver"

SILVER_PREVIEW_SQL = "WITH" + _SILVER + " SELECT * FROM silver ORDER BY order_id LIMIT 5"

GOLD_SALES_BY_CATEGORY_SQL = "WITH" + _SILVER + """
SELECT product_category, SUM(total_price) AS total_price FROM silver GROUP BY product_category"""

GOLD_TOP_PRODUCTS_SQL = "WITH" + _SILVER + """
SELECT product_id, product_name, CAST(SUM(quantity_sold) AS BIGINT) AS quantity_sold
FROM silver GROUP BY product_id, product_name
ORDER BY quantity_sold DESC, product_id, product_name LIMIT 5"""

GOLD_SALES_BY_PAYMENT_SQL = "WITH" + _SILVER + """
SELECT payment_method, SUM(total_price) AS total_price FROM silver GROUP BY payment_method"""

GOLD_TOP_CUSTOMERS_SQL = "WITH" + _SILVER + """
SELECT first_name || ' ' || last_name AS customer_name, total_price FROM (
    SELECT cust_id, first_name, last_name, SUM(total_price) AS total_price
    FROM silver GROUP BY cust_id, first_name, last_name
    ORDER BY total_price DESC, cust_id, first_name, last_name LIMIT 5)
ORDER BY total_price DESC"""

GOLD_MONTHLY_SALES_SQL = "WITH" + _SILVER + """
SELECT strftime(purchase_date, '%Y-%m') AS purchase_month, SUM(total_price) AS total_price
FROM silver GROUP BY 1 ORDER BY 1"""

GOLD_DELIVERY_BY_PAYMENT_SQL = "WITH" + _SILVER + """
SELECT payment_method, AVG(delivery_period) AS avg_delivery_period, COUNT(*) AS rows
FROM silver GROUP BY payment_method"""

SALES_BLANK_DELIVERY_PERIODS_SQL = """
SELECT landing_file, line_no, id AS cust_id, purchase_date, delivery_period FROM sales_feed
WHERE delivery_period IS NULL OR delivery_period IN ('', ' ')"""

_CONTENT = ["id", "first_name", "last_name", "gender", "email", "product_id", "product_name",
            "product_category", "product_price", "quantity_sold", "purchase_date", "delivery_period",
            "payment_method", "shipping_address", "total_price"]

SALES_REPEATED_LINES_SQL = f"""
SELECT landing_file, line_no, id, product_id, purchase_date, copies FROM (
    SELECT *, COUNT(*) OVER (PARTITION BY {', '.join(_CONTENT)}) AS copies FROM sales_feed)
WHERE copies > 1"""


def _non_numeric(c: str) -> str:
    failing = f"NOT COALESCE(regexp_full_match(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), {_NUMERAL}), FALSE)"
    return f"""SELECT '{c}' AS column_name, COUNT(*) FILTER (WHERE {failing}) AS failing,
       COUNT(*) FILTER (WHERE {c} IS NULL) AS nulls,
       COUNT(DISTINCT CASE WHEN {failing} THEN {c} END) AS distinct_failing FROM sales_feed"""


SALES_NON_NUMERIC_VALUES_SQL = " UNION ALL ".join(
    _non_numeric(c) for c in ("product_price", "total_price", "delivery_period"))

SALES_PAYMENT_SPELLINGS_SQL = f"""
SELECT payment_method AS raw_value, {_canonical('payment_method', _PAYMENT)} AS canonical, COUNT(*) AS rows
FROM sales_feed GROUP BY payment_method"""

SALES_CATEGORY_SPELLINGS_SQL = f"""
SELECT product_category AS raw_value, {_canonical('product_category', _CATEGORY)} AS canonical, COUNT(*) AS rows
FROM sales_feed GROUP BY product_category"""

STREAM_MONTHLY_REVENUE_SQL = f"""
WITH lines AS (SELECT DISTINCT ON (landing_file, line_no) * FROM sales_feed),
dated AS (SELECT {_MDY} AS day, {_number('total_price')} AS total FROM lines)
SELECT strftime(day, '%Y-%m') AS purchase_month, COUNT(*) AS rows, SUM(total) AS revenue
FROM dated WHERE day IS NOT NULL GROUP BY 1"""

SALES_CUSTOMER_ATTRIBUTE_CHANGES_SQL = """
SELECT id AS cust_id, COUNT(*) AS rows, COUNT(DISTINCT email) AS emails,
       COUNT(DISTINCT shipping_address) AS addresses
FROM sales_feed WHERE id IS NOT NULL GROUP BY id
HAVING COUNT(DISTINCT email) > 1 OR COUNT(DISTINCT shipping_address) > 1"""

SALES_LATE_PURCHASES_SQL = f"""
WITH d AS (SELECT CAST(landed_at AS DATE) AS landed, {_MDY} AS day FROM sales_feed)
SELECT strftime(landed, '%Y-%m') AS landing_month,
       CAST((year(landed) * 12 + month(landed)) - (year(day) * 12 + month(day)) AS INTEGER) AS months_late,
       COUNT(*) AS rows
FROM d WHERE day IS NOT NULL GROUP BY 1, 2"""

SALES_SHARED_PRODUCT_NAMES_SQL = """
SELECT product_name, COUNT(DISTINCT product_id) AS product_ids, COUNT(*) AS rows
FROM sales_feed WHERE product_name IS NOT NULL AND product_id IS NOT NULL
GROUP BY product_name HAVING COUNT(DISTINCT product_id) > 1"""

_MISSING = ", ".join(f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in _REQUIRED)

SILVER_DROPPED_ROWS_SQL = "WITH" + _SILVER + f"""
SELECT order_id, 'no_delivery_period' AS reason, ['delivery_period'] AS missing_columns, cust_id, product_id,
       COALESCE(total_price, product_price * quantity_sold) AS lost_total
FROM imputed WHERE delivery_period IS NULL
UNION ALL
SELECT order_id, 'incomplete', list_filter([{_MISSING}], lambda x: x IS NOT NULL), cust_id, product_id, total_price
FROM by_product WHERE order_id NOT IN (SELECT order_id FROM silver)"""

CUSTOMER_HISTORY_SQL = f"""
WITH lines AS (
    SELECT *, row_number() OVER (ORDER BY landed_at, landing_file, line_no) AS order_id
    FROM (SELECT DISTINCT ON (landing_file, line_no) * FROM sales_feed WHERE id IS NOT NULL)
),
filled AS (SELECT id, landed_at, order_id, {_fill('email', 'id')}, {_fill('shipping_address', 'id')} FROM lines),
marked AS (
    SELECT *, (lag(order_id) OVER w IS NULL OR email IS DISTINCT FROM lag(email) OVER w
               OR shipping_address IS DISTINCT FROM lag(shipping_address) OVER w)::INTEGER AS opens
    FROM filled WINDOW w AS (PARTITION BY id ORDER BY order_id)
),
numbered AS (SELECT *, CAST(SUM(opens) OVER (PARTITION BY id ORDER BY order_id) AS INTEGER) AS version FROM marked),
versions AS (
    SELECT id AS cust_id, version, any_value(email) AS email, any_value(shipping_address) AS shipping_address,
           min(landed_at) AS valid_from, COUNT(*) AS lines
    FROM numbered GROUP BY id, version
)
SELECT cust_id, version, email, shipping_address, valid_from,
       lead(valid_from) OVER (PARTITION BY cust_id ORDER BY version) AS valid_to, lines FROM versions"""
