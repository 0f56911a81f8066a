-- customer_spending_rank: result statement for DuckDB over views named like the landed tables.
WITH s AS (SELECT o.customer_id, CAST(sum(p.amount) AS DECIMAL(20,2)) AS total_spent
FROM payment_log p JOIN order_ledger o ON p.order_id = o.order_id GROUP BY o.customer_id),
r AS (SELECT customer_id, total_spent, CAST(rank() OVER (ORDER BY total_spent DESC NULLS LAST) AS INTEGER) AS rank_spending FROM s)
SELECT * FROM r
