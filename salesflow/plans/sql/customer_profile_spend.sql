-- customer_profile_spend: result statement for DuckDB over views named like the landed tables.
WITH cur AS (SELECT id AS customer_id, email, address.city AS city FROM profile_docs
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY __v DESC) = 1),
d AS (SELECT DISTINCT * FROM payment_log)
SELECT c.customer_id, c.email, c.city,
  (SELECT count(*) FROM order_ledger o WHERE o.customer_id = c.customer_id) AS orders,
  (SELECT count(*) FROM d WHERE d.customer_id = c.customer_id) AS payments,
  (SELECT CAST(sum(amount) AS DECIMAL(20,2)) FROM d WHERE d.customer_id = c.customer_id AND d.status = 'Completed') AS total_paid,
  (SELECT max(payment_date) FROM d WHERE d.customer_id = c.customer_id AND d.status = 'Completed') AS last_payment_date
FROM cur c
