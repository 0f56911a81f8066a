-- monthly_payments_by_method: result statement for DuckDB over views named like the landed tables.
WITH m AS (SELECT method, strftime(payment_date, '%Y-%m') AS month, CAST(sum(amount) AS DECIMAL(20,2)) AS total_amount
  FROM payment_log WHERE status = 'Completed' GROUP BY 1, 2),
l AS (SELECT *, CASE WHEN month IS NOT NULL THEN lag(total_amount) OVER (PARTITION BY method, month IS NULL ORDER BY month) END AS prev_total FROM m)
SELECT method, month, total_amount, prev_total,
  CAST(round((total_amount - prev_total) * 100 / nullif(prev_total, 0), 2) AS DECIMAL(38,2)) AS change_pct FROM l
