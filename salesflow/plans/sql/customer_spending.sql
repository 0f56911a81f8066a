-- customer_spending: result statement for DuckDB over views named like the landed tables.
SELECT o.customer_id, CAST(sum(p.amount) AS DECIMAL(20,2)) AS total_spent
FROM payment_log p JOIN order_ledger o ON p.order_id = o.order_id GROUP BY o.customer_id
