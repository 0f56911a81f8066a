-- payments_without_profile: result statement for DuckDB over views named like the landed tables.
SELECT customer_id, count(*) AS payments, CAST(sum(amount) AS DECIMAL(20,2)) AS total_amount FROM payment_log p
WHERE customer_id IS NULL OR customer_id NOT IN (SELECT id FROM profile_docs) GROUP BY customer_id
