-- order_payment_running_total: result statement for DuckDB over views named like the landed tables.
SELECT order_id, payment_id, payment_date, amount,
  CAST(sum(amount) OVER (PARTITION BY order_id ORDER BY payment_date NULLS FIRST RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(20,2)) AS running_total FROM payment_log
