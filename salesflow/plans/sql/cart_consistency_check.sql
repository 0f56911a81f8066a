-- cart_consistency_check: result statement for DuckDB over views named like the landed tables.
WITH dc AS (SELECT DISTINCT c FROM (SELECT unnest(carts) AS c FROM cart_pages) WHERE c IS NOT NULL)
, s AS (SELECT c, coalesce(len(c.products), 0) AS items,
  coalesce(list_sum(list_transform(c.products, lambda p: coalesce(p.quantity, 0))), 0) AS units,
  coalesce(list_sum(list_transform(c.products, lambda p: coalesce(p.total, 0.0))), 0.0) AS items_total FROM dc)
SELECT c.id AS cart_id, c.userId AS user_id, CAST(items AS INTEGER) AS items, CAST(units AS BIGINT) AS units,
  coalesce(items = c.totalProducts, false) AS count_ok, coalesce(units = c.totalQuantity, false) AS quantity_ok,
  coalesce(round(abs(items_total - c.total), 9) <= 0.01, false) AS total_ok FROM s
