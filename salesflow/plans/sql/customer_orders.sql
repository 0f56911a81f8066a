-- customer_orders: result statement for DuckDB over views named like the landed tables.
WITH prof AS (
  SELECT id AS customer_id, name.firstname AS firstname, name.lastname AS lastname
  FROM profile_docs QUALIFY row_number() OVER (PARTITION BY id ORDER BY __v DESC) = 1)
SELECT o.customer_id, p.firstname, p.lastname, o.order_id, o.order_date FROM order_ledger o JOIN prof p ON o.customer_id = p.customer_id
