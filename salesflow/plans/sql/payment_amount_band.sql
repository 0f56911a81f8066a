-- payment_amount_band: result statement for DuckDB over views named like the landed tables.
SELECT payment_id, amount, CASE WHEN amount >= 200 THEN 'High' WHEN amount BETWEEN 100 AND 199 THEN 'Medium' ELSE 'Low' END AS amount_category FROM payment_log
