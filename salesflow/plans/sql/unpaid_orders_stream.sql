-- unpaid_orders_stream: result statement for DuckDB over views named like the landed tables.
WITH p AS (SELECT DISTINCT payment_id, order_id, payment_date, status FROM payment_log),
a AS (SELECT order_id, count(*) AS attempts, max(payment_date) AS last_attempt, bool_or(coalesce(status = 'Completed', false)) AS paid FROM p GROUP BY order_id)
SELECT o.order_id, o.customer_id, o.order_date, CAST((SELECT CAST(max(recorded_at) AS DATE) FROM payment_log) - o.order_date AS INT) AS age_days,
  coalesce(a.attempts, 0) AS attempts, a.last_attempt
FROM order_ledger o LEFT JOIN a USING (order_id) WHERE o.status IS DISTINCT FROM 'cancelled' AND NOT coalesce(a.paid, false)
