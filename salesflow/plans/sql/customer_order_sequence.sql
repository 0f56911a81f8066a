-- customer_order_sequence: result statement for DuckDB over views named like the landed tables.
SELECT customer_id, order_id, order_date,
  CAST(row_number() OVER (PARTITION BY customer_id ORDER BY order_date ASC NULLS FIRST, order_id) AS INTEGER) AS row_num FROM order_ledger
