-- payment_customer_names: result statement for DuckDB over views named like the landed tables.
WITH prof AS (
  SELECT id AS customer_id, name.firstname AS firstname, name.lastname AS lastname
  FROM profile_docs QUALIFY row_number() OVER (PARTITION BY id ORDER BY __v DESC) = 1)
SELECT p.payment_id, p.customer_id, f.firstname, f.lastname, p.amount, p.method, p.status FROM payment_log p JOIN prof f ON p.customer_id = f.customer_id
