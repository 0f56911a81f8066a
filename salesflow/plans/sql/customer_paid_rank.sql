-- customer_paid_rank: result statement for DuckDB over views named like the landed tables.
WITH t AS (SELECT customer_id, CAST(sum(amount) AS DECIMAL(20,2)) AS total_paid FROM payment_log GROUP BY customer_id)
SELECT customer_id, total_paid, CAST(rank() OVER (ORDER BY total_paid DESC NULLS LAST) AS INTEGER) AS rank_position FROM t
