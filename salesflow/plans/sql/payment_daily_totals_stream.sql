-- payment_daily_totals_stream: the final state of the stream, once every row has landed, for DuckDB.
SELECT payment_date, method, count(*) AS payments,
  CAST(sum(amount) FILTER (WHERE status = 'Completed') AS DECIMAL(20,2)) AS completed_amount
FROM payment_log GROUP BY payment_date, method
