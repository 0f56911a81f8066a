-- frequent_product_sets: result statement for DuckDB over views named like the landed tables.
WITH RECURSIVE items AS (SELECT DISTINCT c.id AS cart, p.id AS product FROM (SELECT c.id, unnest(c.products) AS p FROM (SELECT unnest(carts) AS c FROM cart_pages)) AS c
    WHERE c.id IS NOT NULL AND p.id IS NOT NULL),
sets AS (SELECT [product] AS s, list(cart) AS carts FROM items GROUP BY product HAVING count(*) >= 3
  UNION ALL SELECT s || [product], list(cart) FROM (SELECT s, unnest(carts) AS cart FROM sets) JOIN items USING (cart) WHERE product > s[-1] GROUP BY s, product HAVING count(*) >= 3)
SELECT array_to_string(s, ',') AS products, CAST(len(s) AS INT) AS size, len(carts) AS carts FROM sets WHERE len(s) >= 3
