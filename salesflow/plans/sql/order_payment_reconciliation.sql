-- order_payment_reconciliation: result statement for DuckDB over views named like the landed tables.
WITH p AS (SELECT DISTINCT * FROM payment_log),
g AS (
  SELECT o.order_id, o.customer_id, o.status, count(p.payment_id) AS payments,
    CAST(sum(p.amount) FILTER (p.status = 'Completed') AS DECIMAL(20,2)) AS paid_amount,
    count(DISTINCT p.customer_id) FILTER (p.customer_id IS DISTINCT FROM o.customer_id) AS other_payers,
    count(*) FILTER (p.status = 'Completed') AS done
  FROM order_ledger o LEFT JOIN p ON p.order_id = o.order_id GROUP BY ALL)
SELECT order_id, customer_id, status, payments, paid_amount, other_payers, CASE
    WHEN status = 'cancelled' AND done > 0 THEN 'cancelled but paid'
    WHEN status IN ('shipped', 'delivered') AND done = 0 THEN 'shipped but unpaid'
    WHEN other_payers > 0 THEN 'other payer' ELSE 'ok' END AS finding
FROM g
