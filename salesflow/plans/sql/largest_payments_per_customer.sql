-- largest_payments_per_customer: result statement for DuckDB over views named like the landed tables.
SELECT customer_id, payment_id, amount,
  CAST(row_number() OVER (PARTITION BY customer_id ORDER BY amount DESC NULLS LAST, payment_id) AS INTEGER) AS row_num FROM payment_log
