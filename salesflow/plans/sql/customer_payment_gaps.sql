-- customer_payment_gaps: result statement for DuckDB over views named like the landed tables.
WITH d AS (SELECT DISTINCT * FROM payment_log WHERE customer_id IS NOT NULL)
SELECT customer_id, payment_id, payment_date,
  CAST(payment_date - lag(payment_date) OVER (PARTITION BY customer_id ORDER BY payment_date ASC NULLS FIRST, payment_id) AS INTEGER) AS days_since_previous FROM d
