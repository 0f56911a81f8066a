-- failed_payment_episodes: result statement for DuckDB over views named like the landed tables.
WITH RECURSIVE rows AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY payment_date, payment_id) AS n FROM (SELECT DISTINCT payment_id, order_id, payment_date, status
    FROM payment_log WHERE order_id IS NOT NULL AND payment_date IS NOT NULL AND status IN ('Failed', 'Completed'))),
walk AS (  -- the open episode after each row, if any, and the one that the row closed
  SELECT order_id, n, payment_id, payment_date, status, CASE WHEN status = 'Failed' THEN payment_id END AS episode,
    CASE WHEN status = 'Failed' THEN payment_date END AS latest, CAST(NULL AS BIGINT) AS closed FROM rows WHERE n = 1
  UNION ALL
  SELECT r.order_id, r.n, r.payment_id, r.payment_date, r.status,
    CASE WHEN r.status = 'Completed' THEN CASE WHEN r.payment_date - w.latest <= 3 THEN NULL ELSE w.episode END
      WHEN r.payment_date - w.latest <= 3 THEN w.episode ELSE r.payment_id END,
    CASE WHEN r.status = 'Completed' THEN CASE WHEN r.payment_date - w.latest <= 3 THEN NULL ELSE w.latest END ELSE r.payment_date END,
    CASE WHEN r.status = 'Completed' AND r.payment_date - w.latest <= 3 THEN w.episode END
  FROM walk w JOIN rows r ON r.order_id = w.order_id AND r.n = w.n + 1)
SELECT f.order_id, f.episode AS first_payment_id, CAST(count(*) AS INT) AS failures, min(f.payment_date) AS first_failed, max(f.payment_date) AS last_failed,
  CASE WHEN any_value(c.payment_id) IS NULL THEN 'lapsed' ELSE 'recovered' END AS outcome, any_value(c.payment_id) AS recovered_by
FROM walk f LEFT JOIN walk c ON c.closed = f.episode AND c.order_id = f.order_id WHERE f.status = 'Failed' GROUP BY f.order_id, f.episode
