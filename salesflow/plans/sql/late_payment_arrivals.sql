-- late_payment_arrivals: result statement for DuckDB over views named like the landed tables.
WITH d AS (SELECT DISTINCT * FROM payment_log), x AS (SELECT strftime(payment_date, '%Y-%m') AS month,
  CAST(CAST(timezone('UTC', recorded_at) AS DATE) - payment_date AS INTEGER) AS delay_days FROM d)
SELECT month, count(*) AS records, count(*) FILTER (WHERE delay_days > 1) AS late_records, max(delay_days) AS max_delay_days FROM x GROUP BY month
