"""What the customer reports return, as DuckDB SQL over the raw sales feed."""

from tabular_insights.plans.medallion_sql import SILVER_SQL

RETENTION_SQL = f"""
WITH silver AS ({SILVER_SQL}),
months AS (
    SELECT cust_id, date_trunc('month', purchase_date) AS month, sum(total_price) AS revenue
    FROM silver GROUP BY ALL
), cohorts AS (
    SELECT *, min(month) OVER (PARTITION BY cust_id) AS cohort FROM months
), sizes AS (
    SELECT cohort, count(DISTINCT cust_id) AS customers FROM cohorts GROUP BY cohort
)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, date_diff('month', cohort, month)::int AS months_since,
       customers, count(*) AS active, count(*) / customers AS retention, sum(revenue) AS revenue
FROM cohorts JOIN sizes USING (cohort) GROUP BY cohort, month, customers
"""

RECOMMENDATIONS_SQL = f"""
WITH silver AS ({SILVER_SQL}),
bought AS (SELECT DISTINCT cust_id, product_id FROM silver),
buyers AS (SELECT product_id, count(*) AS n FROM bought GROUP BY ALL),
likeness AS (
    SELECT a.product_id AS owned, b.product_id AS offered, count(*) / sqrt(any_value(x.n) * any_value(y.n)) AS likeness
    FROM bought a JOIN bought b ON a.cust_id = b.cust_id AND a.product_id <> b.product_id
    JOIN buyers x ON x.product_id = a.product_id JOIN buyers y ON y.product_id = b.product_id
    GROUP BY ALL
), scores AS (
    SELECT cust_id, offered AS product_id, sum(likeness) AS score
    FROM bought JOIN likeness ON product_id = owned GROUP BY ALL
)
SELECT cust_id, row_number() OVER (PARTITION BY cust_id ORDER BY round(score, 6) DESC, product_id)::int AS rank, product_id, score
FROM scores ANTI JOIN bought USING (cust_id, product_id) QUALIFY rank <= 5
"""
