-- customer_retention: result statement for DuckDB over views named like the landed tables.
WITH o AS (SELECT customer_id, date_trunc('month', order_date) AS m FROM order_ledger
           WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
c AS (SELECT customer_id, min(m) AS cohort FROM o GROUP BY 1),
n AS (SELECT cohort, count(*) AS size FROM c GROUP BY 1)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, date_diff('month', cohort, m) AS months_since,
  count(DISTINCT customer_id) AS customers, count(DISTINCT customer_id) / any_value(size) AS share
FROM o JOIN c USING (customer_id) JOIN n USING (cohort) GROUP BY cohort, m
