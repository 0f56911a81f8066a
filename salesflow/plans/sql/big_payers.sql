-- big_payers: result statement for DuckDB over views named like the landed tables.
WITH prof AS (
  SELECT id AS customer_id, name.firstname AS firstname, name.lastname AS lastname
  FROM profile_docs QUALIFY row_number() OVER (PARTITION BY id ORDER BY __v DESC) = 1), t AS (SELECT f.customer_id, f.firstname, f.lastname, CAST(sum(p.amount) AS DECIMAL(20,2)) AS total_paid
FROM payment_log p JOIN prof f ON p.customer_id = f.customer_id GROUP BY ALL)
SELECT * FROM t WHERE total_paid > 200
