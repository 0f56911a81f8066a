-- customer_payment_outer_distinct: result statement for DuckDB over views named like the landed tables.
WITH prof AS (
  SELECT id AS customer_id, name.firstname AS firstname, name.lastname AS lastname
  FROM profile_docs QUALIFY row_number() OVER (PARTITION BY id ORDER BY __v DESC) = 1)
SELECT f.customer_id, f.firstname, p.amount FROM prof f LEFT JOIN payment_log p ON p.customer_id = f.customer_id
UNION
SELECT f.customer_id, f.firstname, p.amount FROM prof f RIGHT JOIN payment_log p ON p.customer_id = f.customer_id
