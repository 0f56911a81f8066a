-- flatten_cart_items: result statement for DuckDB over views named like the landed tables.
WITH c AS (SELECT unnest(carts) AS c, total, skip, "limit" FROM cart_pages),
i AS (SELECT c, total, skip, "limit", CASE WHEN len(c.products) > 0 THEN generate_series(0, len(c.products) - 1) ELSE [NULL] END AS poss FROM c),
e AS (SELECT c, total, skip, "limit", unnest(poss) AS item_pos FROM i)
SELECT c.id AS carts__id, CAST(item_pos AS INTEGER) AS item_pos, c.products[item_pos + 1].id AS carts__products__id,
  c.products[item_pos + 1].title AS carts__products__title, c.products[item_pos + 1].price AS carts__products__price,
  c.products[item_pos + 1].quantity AS carts__products__quantity, c.products[item_pos + 1].total AS carts__products__total,
  c.products[item_pos + 1].discountPercentage AS carts__products__discountPercentage,
  c.products[item_pos + 1].discountedTotal AS carts__products__discountedTotal, c.products[item_pos + 1].thumbnail AS carts__products__thumbnail,
  c.total AS carts__total, c.discountedTotal AS carts__discountedTotal, c.userId AS carts__userId,
  c.totalProducts AS carts__totalProducts, c.totalQuantity AS carts__totalQuantity, total, skip, "limit" FROM e
