-- repeated_payment_records: result statement for DuckDB over views named like the landed tables.
SELECT payment_id, count(*) AS copies, count(DISTINCT (payment_id, order_id, customer_id, amount, payment_date, method, status, recorded_at)) = 1 AS identical
FROM payment_log GROUP BY payment_id HAVING count(*) > 1
