-- total_by_method: result statement for DuckDB over views named like the landed tables.
SELECT method, CAST(sum(amount) AS DECIMAL(20,2)) AS total_amount FROM payment_log GROUP BY method
