-- payment_totals_as_known: result statement for DuckDB over views named like the landed tables.
WITH p AS (SELECT DISTINCT payment_id, amount, payment_date, recorded_at FROM payment_log WHERE status = 'Completed' AND payment_date IS NOT NULL),
c AS (SELECT m, CAST(unnest(generate_series(m, (SELECT date_trunc('month', max(recorded_at)) FROM p), INTERVAL 1 MONTH)) AS DATE) AS closing
  FROM (SELECT DISTINCT CAST(date_trunc('month', payment_date) AS TIMESTAMP) AS m FROM p)),
k AS (SELECT m, closing, coalesce((SELECT sum(amount) FROM p WHERE date_trunc('month', payment_date) = m AND recorded_at < closing + INTERVAL 1 MONTH), 0) AS known FROM c)
SELECT strftime(m, '%Y-%m') AS month, strftime(closing, '%Y-%m') AS closing_month, CAST(known AS DECIMAL(20,2)) AS known_amount,
  CAST(known - coalesce(lag(known) OVER (PARTITION BY m ORDER BY closing), 0) AS DECIMAL(20,2)) AS added_amount FROM k
