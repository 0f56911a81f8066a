-- customer_payment_running_total: result statement for DuckDB over views named like the landed tables.
SELECT customer_id, payment_id, amount,
  CAST(sum(amount) OVER (PARTITION BY customer_id ORDER BY payment_id RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(20,2)) AS running_total FROM payment_log
