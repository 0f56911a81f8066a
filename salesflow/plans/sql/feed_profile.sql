-- feed_profile: result statement for DuckDB over views named like the landed tables.
WITH cells AS (SELECT 'customers' AS source_table, 'customer_id' AS column_name, CAST(customer_id AS VARCHAR) AS v FROM customer_feed
  UNION ALL SELECT 'customers' AS source_table, 'name' AS column_name, CAST(name AS VARCHAR) AS v FROM customer_feed
  UNION ALL SELECT 'customers' AS source_table, 'email' AS column_name, CAST(email AS VARCHAR) AS v FROM customer_feed
  UNION ALL SELECT 'customers' AS source_table, 'address' AS column_name, CAST(address AS VARCHAR) AS v FROM customer_feed
  UNION ALL SELECT 'products' AS source_table, 'product_id' AS column_name, CAST(product_id AS VARCHAR) AS v FROM product_feed
  UNION ALL SELECT 'products' AS source_table, 'name' AS column_name, CAST(name AS VARCHAR) AS v FROM product_feed
  UNION ALL SELECT 'products' AS source_table, 'category' AS column_name, CAST(category AS VARCHAR) AS v FROM product_feed
  UNION ALL SELECT 'products' AS source_table, 'price' AS column_name, CAST(price AS VARCHAR) AS v FROM product_feed
  UNION ALL SELECT 'orders' AS source_table, 'order_id' AS column_name, CAST(order_id AS VARCHAR) AS v FROM order_feed
  UNION ALL SELECT 'orders' AS source_table, 'customer_id' AS column_name, CAST(customer_id AS VARCHAR) AS v FROM order_feed
  UNION ALL SELECT 'orders' AS source_table, 'product_id' AS column_name, CAST(product_id AS VARCHAR) AS v FROM order_feed
  UNION ALL SELECT 'orders' AS source_table, 'quantity' AS column_name, CAST(quantity AS VARCHAR) AS v FROM order_feed
  UNION ALL SELECT 'orders' AS source_table, 'order_date' AS column_name, CAST(order_date AS VARCHAR) AS v FROM order_feed
  UNION ALL SELECT 'orders' AS source_table, 'status' AS column_name, CAST(status AS VARCHAR) AS v FROM order_feed
  UNION ALL SELECT 'orders' AS source_table, 'total_amount' AS column_name, CAST(total_amount AS VARCHAR) AS v FROM order_feed),
marked AS (SELECT *, (v IS NULL OR v IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS gone FROM cells),
ranked AS (SELECT source_table, column_name, v, count(*) AS n, row_number() OVER (PARTITION BY source_table, column_name ORDER BY count(*) DESC, v) AS place
  FROM marked WHERE NOT gone GROUP BY source_table, column_name, v)
SELECT m.source_table, m.column_name, count(*) AS rows, count(*) FILTER (gone) AS missing, count(DISTINCT m.v) FILTER (NOT gone) AS distinct_values,
  count(*) FILTER (NOT gone AND regexp_full_match(regexp_replace(m.v, '^[\s\x0b\x1c-\x1f\x{85}\x{a0}]+|[\s\x0b\x1c-\x1f\x{85}\x{a0}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS numbers,
  CAST(min(length(m.v)) FILTER (NOT gone) AS INT) AS min_length, CAST(max(length(m.v)) FILTER (NOT gone) AS INT) AS max_length,
  any_value(r.v) AS most_frequent, coalesce(any_value(r.n), 0) AS most_frequent_rows
FROM marked m LEFT JOIN ranked r ON r.source_table = m.source_table AND r.column_name = m.column_name AND r.place = 1 GROUP BY m.source_table, m.column_name
