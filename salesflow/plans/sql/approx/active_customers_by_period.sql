-- approx/active_customers_by_period: result statement for DuckDB over views named like the landed tables.
WITH m AS (SELECT DISTINCT strftime(order_date, '%Y-%m') AS m FROM order_ledger WHERE order_date IS NOT NULL)
SELECT a.m AS from_month, b.m AS to_month, count(DISTINCT o.customer_id) AS customers
FROM m a JOIN m b ON a.m <= b.m LEFT JOIN order_ledger o ON strftime(o.order_date, '%Y-%m') BETWEEN a.m AND b.m GROUP BY ALL
