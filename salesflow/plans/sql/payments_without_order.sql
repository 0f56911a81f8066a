-- payments_without_order: result statement for DuckDB over views named like the landed tables.
SELECT payment_id, order_id, customer_id, amount FROM payment_log p
WHERE order_id IS NULL OR NOT EXISTS (SELECT 1 FROM order_ledger o WHERE o.order_id = p.order_id)
