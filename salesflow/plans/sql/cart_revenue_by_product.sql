-- cart_revenue_by_product: result statement for DuckDB over views named like the landed tables.
WITH dc AS (SELECT DISTINCT c FROM (SELECT unnest(carts) AS c FROM cart_pages) WHERE c IS NOT NULL)
, it AS (SELECT c.id AS cart_id, unnest(c.products) AS p FROM dc),
r AS (SELECT p.id AS product_id, CAST(sum(p.quantity) AS BIGINT) AS units, count(DISTINCT cart_id) AS carts,
  sum(p.discountedTotal) AS revenue, sum(p.total) AS gross FROM it WHERE p.id IS NOT NULL GROUP BY 1)
SELECT * FROM r
