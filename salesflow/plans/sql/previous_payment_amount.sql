-- previous_payment_amount: result statement for DuckDB over views named like the landed tables.
SELECT customer_id, payment_id, amount, lag(amount) OVER (PARTITION BY customer_id ORDER BY payment_id) AS previous_payment FROM payment_log
