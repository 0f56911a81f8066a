-- approx/approx_distinct_customers_by_month: result statement for DuckDB over views named like the landed tables.
SELECT strftime(order_date, '%Y-%m') AS month, count(DISTINCT customer_id) AS customers FROM order_ledger GROUP BY 1
