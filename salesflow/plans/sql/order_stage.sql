-- order_stage: result statement for DuckDB over views named like the landed tables.
SELECT order_id, CASE WHEN status = 'shipped' THEN 'Completed' WHEN status = 'pending' THEN 'In Progress' ELSE 'Other' END AS order_stage FROM order_ledger
