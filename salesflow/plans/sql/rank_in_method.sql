-- rank_in_method: result statement for DuckDB over views named like the landed tables.
SELECT method, payment_id, amount, CAST(rank() OVER (PARTITION BY method ORDER BY amount DESC NULLS LAST) AS INTEGER) AS rank_in_method FROM payment_log
