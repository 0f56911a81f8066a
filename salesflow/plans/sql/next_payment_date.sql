-- next_payment_date: result statement for DuckDB over views named like the landed tables.
SELECT order_id, payment_id, payment_date,
  lead(payment_date) OVER (PARTITION BY order_id ORDER BY payment_date ASC NULLS FIRST, amount ASC NULLS FIRST, payment_id) AS next_payment FROM payment_log
