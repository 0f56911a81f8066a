-- product_recommendations: the ten products most similar to those in each customer's carts, for DuckDB.
WITH c AS (SELECT unnest(carts) AS c FROM cart_pages),
i AS (SELECT DISTINCT c.id AS cart, c.userId AS customer, unnest(c.products).id AS product FROM c),
b AS (SELECT DISTINCT cart, product FROM i WHERE cart IS NOT NULL AND product IS NOT NULL),
o AS (SELECT DISTINCT customer, product FROM i WHERE customer IS NOT NULL AND product IS NOT NULL),
n AS (SELECT product, count(*) AS n FROM b GROUP BY product),
s AS (SELECT x.product AS a, y.product AS b, count(*) AS both_in FROM b x JOIN b y USING (cart) WHERE x.product <> y.product GROUP BY ALL),
j AS (SELECT a, b, both_in / (na.n + nb.n - both_in) AS score FROM s JOIN n na ON na.product = a JOIN n nb ON nb.product = b),
r AS (SELECT customer, b AS product, max(score) AS score FROM o JOIN j ON a = o.product GROUP BY ALL),
t AS (SELECT *, row_number() OVER (PARTITION BY customer ORDER BY score DESC, product) AS k
  FROM r WHERE NOT EXISTS (FROM o WHERE o.customer = r.customer AND o.product = r.product))
SELECT customer AS customer_id, CAST(k AS INTEGER) AS rank, product AS product_id, score FROM t WHERE k <= 10
