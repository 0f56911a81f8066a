-- payment_value_band: result statement for DuckDB over views named like the landed tables.
SELECT payment_id, amount, CASE WHEN amount > 300 THEN 'High Value' WHEN amount BETWEEN 100 AND 300 THEN 'Medium Value' ELSE 'Low Value' END AS payment_category FROM payment_log
