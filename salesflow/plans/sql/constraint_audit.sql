-- constraint_audit: result statement for DuckDB over views named like the landed tables.
WITH cust_v AS (
  SELECT *, CASE
    WHEN customer_id IS NULL THEN 'Null customer_id'
    WHEN line_no > min(line_no) OVER (PARTITION BY customer_id) THEN 'Duplicate customer_id'
    WHEN ((email IS NULL OR email IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) OR regexp_replace(email, '^[\t\n\x0b\f\r \x1c-\x1f\x85\pZ]+|[\t\n\x0b\f\r \x1c-\x1f\x85\pZ]+$', '', 'g') = '') THEN 'Null or empty email'
    WHEN NOT coalesce(regexp_full_match(email, '[^@\t\n\x0b\f\r \x1c-\x1f\x85\pZ]+@[^@\t\n\x0b\f\r \x1c-\x1f\x85\pZ]+\.[^@\t\n\x0b\f\r \x1c-\x1f\x85\pZ]+\n?'), false) THEN 'Malformed email'
  END AS rejection_reason FROM customer_feed),
prod_v AS (
  SELECT *, CASE
    WHEN product_id IS NULL THEN 'Null product_id'
    WHEN line_no > min(line_no) OVER (PARTITION BY product_id) THEN 'Duplicate product_id'
    WHEN ((category IS NULL OR category IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) OR regexp_replace(category, '^[\t\n\x0b\f\r \x1c-\x1f\x85\pZ]+|[\t\n\x0b\f\r \x1c-\x1f\x85\pZ]+$', '', 'g') = '') THEN 'Null category'
    WHEN coalesce((CASE WHEN regexp_matches(regexp_replace(price, '^[\t\n\x0b\f\r \x1c-\x1f\x85\pZ]+|[\t\n\x0b\f\r \x1c-\x1f\x85\pZ]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(price, '^[\t\n\x0b\f\r \x1c-\x1f\x85\pZ]+|[\t\n\x0b\f\r \x1c-\x1f\x85\pZ]+$', '', 'g') AS DOUBLE) END) < 0, false) THEN 'Negative price'
  END AS rejection_reason FROM product_feed),
ord_v AS (
  SELECT *, CASE
    WHEN order_id IS NULL THEN 'Null order_id'
    WHEN line_no > min(line_no) OVER (PARTITION BY order_id) THEN 'Duplicate order_id'
    WHEN (quantity IS NULL OR quantity IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) THEN 'Null quantity'
    WHEN NOT coalesce(lower(regexp_replace(status, '^[\t\n\x0b\f\r \x1c-\x1f\x85\pZ]+|[\t\n\x0b\f\r \x1c-\x1f\x85\pZ]+$', '', 'g')) IN ('completed', 'pending', 'cancelled', 'shipped'), false) THEN 'Invalid status'
    WHEN coalesce((CASE WHEN regexp_matches(regexp_replace(total_amount, '^[\t\n\x0b\f\r \x1c-\x1f\x85\pZ]+|[\t\n\x0b\f\r \x1c-\x1f\x85\pZ]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(total_amount, '^[\t\n\x0b\f\r \x1c-\x1f\x85\pZ]+|[\t\n\x0b\f\r \x1c-\x1f\x85\pZ]+$', '', 'g') AS DOUBLE) END) < 0, false) THEN 'Negative total_amount'
    WHEN customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM cust_v WHERE rejection_reason IS NULL AND customer_id IS NOT NULL) THEN 'Orphan customer_id'
    WHEN product_id IS NULL OR product_id NOT IN (SELECT product_id FROM prod_v WHERE rejection_reason IS NULL AND product_id IS NOT NULL) THEN 'Orphan product_id'
  END AS rejection_reason FROM order_feed),
t_orders AS (
  SELECT order_id, customer_id, product_id,
    TRY_CAST(trunc((CASE WHEN regexp_matches(regexp_replace(quantity, '^[\t\n\x0b\f\r \x1c-\x1f\x85\pZ]+|[\t\n\x0b\f\r \x1c-\x1f\x85\pZ]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(quantity, '^[\t\n\x0b\f\r \x1c-\x1f\x85\pZ]+|[\t\n\x0b\f\r \x1c-\x1f\x85\pZ]+$', '', 'g') AS DOUBLE) END)) AS INTEGER) AS quantity, (CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN TRY_CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END) AS order_date,
    status, (CASE WHEN abs(round(CASE WHEN regexp_matches(regexp_replace(total_amount, '^[\t\n\x0b\f\r \x1c-\x1f\x85\pZ]+|[\t\n\x0b\f\r \x1c-\x1f\x85\pZ]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(total_amount, '^[\t\n\x0b\f\r \x1c-\x1f\x85\pZ]+|[\t\n\x0b\f\r \x1c-\x1f\x85\pZ]+$', '', 'g') AS DECIMAL(38,10)) END, 2)) < 100000000 THEN CAST(round(CASE WHEN regexp_matches(regexp_replace(total_amount, '^[\t\n\x0b\f\r \x1c-\x1f\x85\pZ]+|[\t\n\x0b\f\r \x1c-\x1f\x85\pZ]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(total_amount, '^[\t\n\x0b\f\r \x1c-\x1f\x85\pZ]+|[\t\n\x0b\f\r \x1c-\x1f\x85\pZ]+$', '', 'g') AS DECIMAL(38,10)) END, 2) AS DECIMAL(10,2)) END) AS total_amount
  FROM ord_v WHERE rejection_reason IS NULL),
t_products AS (
  SELECT product_id, name, category, (CASE WHEN abs(round(CASE WHEN regexp_matches(regexp_replace(price, '^[\t\n\x0b\f\r \x1c-\x1f\x85\pZ]+|[\t\n\x0b\f\r \x1c-\x1f\x85\pZ]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(price, '^[\t\n\x0b\f\r \x1c-\x1f\x85\pZ]+|[\t\n\x0b\f\r \x1c-\x1f\x85\pZ]+$', '', 'g') AS DECIMAL(38,10)) END, 2)) < 100000000 THEN CAST(round(CASE WHEN regexp_matches(regexp_replace(price, '^[\t\n\x0b\f\r \x1c-\x1f\x85\pZ]+|[\t\n\x0b\f\r \x1c-\x1f\x85\pZ]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(price, '^[\t\n\x0b\f\r \x1c-\x1f\x85\pZ]+|[\t\n\x0b\f\r \x1c-\x1f\x85\pZ]+$', '', 'g') AS DECIMAL(38,10)) END, 2) AS DECIMAL(10,2)) END) AS price FROM prod_v WHERE rejection_reason IS NULL),
t_customers AS (SELECT customer_id, name, email, address FROM cust_v WHERE rejection_reason IS NULL)
SELECT 'customers' AS table_name, 'primary_key' AS constraint_name, CAST((SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM (SELECT * FROM cust_v WHERE rejection_reason IS NULL) WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1)) AS BIGINT) AS violations
UNION ALL
SELECT 'customers' AS table_name, 'unique_email' AS constraint_name, CAST((SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM (SELECT * FROM cust_v WHERE rejection_reason IS NULL) WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1)) AS BIGINT) AS violations
UNION ALL
SELECT 'customers' AS table_name, 'name_length' AS constraint_name, CAST((SELECT count(*) FROM (SELECT * FROM cust_v WHERE rejection_reason IS NULL) WHERE length(name) > 100) AS BIGINT) AS violations
UNION ALL
SELECT 'customers' AS table_name, 'email_length' AS constraint_name, CAST((SELECT count(*) FROM (SELECT * FROM cust_v WHERE rejection_reason IS NULL) WHERE length(email) > 255) AS BIGINT) AS violations
UNION ALL
SELECT 'customers' AS table_name, 'address_length' AS constraint_name, CAST((SELECT count(*) FROM (SELECT * FROM cust_v WHERE rejection_reason IS NULL) WHERE length(address) > 255) AS BIGINT) AS violations
UNION ALL
SELECT 'products' AS table_name, 'primary_key' AS constraint_name, CAST((SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM (SELECT * FROM prod_v WHERE rejection_reason IS NULL) WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1)) AS BIGINT) AS violations
UNION ALL
SELECT 'products' AS table_name, 'name_length' AS constraint_name, CAST((SELECT count(*) FROM (SELECT * FROM prod_v WHERE rejection_reason IS NULL) WHERE length(name) > 255) AS BIGINT) AS violations
UNION ALL
SELECT 'products' AS table_name, 'category_length' AS constraint_name, CAST((SELECT count(*) FROM (SELECT * FROM prod_v WHERE rejection_reason IS NULL) WHERE length(category) > 100) AS BIGINT) AS violations
UNION ALL
SELECT 'products' AS table_name, 'price_range' AS constraint_name, CAST((SELECT count(*) FROM (SELECT * FROM prod_v WHERE rejection_reason IS NULL) WHERE (coalesce(abs(round(CASE WHEN regexp_matches(regexp_replace(price, '^[\t\n\x0b\f\r \x1c-\x1f\x85\pZ]+|[\t\n\x0b\f\r \x1c-\x1f\x85\pZ]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(price, '^[\t\n\x0b\f\r \x1c-\x1f\x85\pZ]+|[\t\n\x0b\f\r \x1c-\x1f\x85\pZ]+$', '', 'g') AS DECIMAL(38,10)) END, 2)) >= 100000000, abs((CASE WHEN regexp_matches(regexp_replace(price, '^[\t\n\x0b\f\r \x1c-\x1f\x85\pZ]+|[\t\n\x0b\f\r \x1c-\x1f\x85\pZ]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(price, '^[\t\n\x0b\f\r \x1c-\x1f\x85\pZ]+|[\t\n\x0b\f\r \x1c-\x1f\x85\pZ]+$', '', 'g') AS DOUBLE) END)) >= 100000000, false))) AS BIGINT) AS violations
UNION ALL
SELECT 'orders' AS table_name, 'primary_key' AS constraint_name, CAST((SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM (SELECT * FROM ord_v WHERE rejection_reason IS NULL) WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1)) AS BIGINT) AS violations
UNION ALL
SELECT 'orders' AS table_name, 'customer_reference' AS constraint_name, CAST((SELECT count(*) FROM (SELECT * FROM ord_v WHERE rejection_reason IS NULL) WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM cust_v WHERE rejection_reason IS NULL AND customer_id IS NOT NULL)) AS BIGINT) AS violations
UNION ALL
SELECT 'orders' AS table_name, 'product_reference' AS constraint_name, CAST((SELECT count(*) FROM (SELECT * FROM ord_v WHERE rejection_reason IS NULL) WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM prod_v WHERE rejection_reason IS NULL AND product_id IS NOT NULL)) AS BIGINT) AS violations
UNION ALL
SELECT 'orders' AS table_name, 'order_date_valid' AS constraint_name, CAST((SELECT count(*) FROM (SELECT * FROM ord_v WHERE rejection_reason IS NULL) WHERE NOT (order_date IS NULL OR order_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AND (CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN TRY_CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END) IS NULL) AS BIGINT) AS violations
UNION ALL
SELECT 'orders' AS table_name, 'status_length' AS constraint_name, CAST((SELECT count(*) FROM (SELECT * FROM ord_v WHERE rejection_reason IS NULL) WHERE length(status) > 50) AS BIGINT) AS violations
UNION ALL
SELECT 'orders' AS table_name, 'total_amount_range' AS constraint_name, CAST((SELECT count(*) FROM (SELECT * FROM ord_v WHERE rejection_reason IS NULL) WHERE (coalesce(abs(round(CASE WHEN regexp_matches(regexp_replace(total_amount, '^[\t\n\x0b\f\r \x1c-\x1f\x85\pZ]+|[\t\n\x0b\f\r \x1c-\x1f\x85\pZ]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(total_amount, '^[\t\n\x0b\f\r \x1c-\x1f\x85\pZ]+|[\t\n\x0b\f\r \x1c-\x1f\x85\pZ]+$', '', 'g') AS DECIMAL(38,10)) END, 2)) >= 100000000, abs((CASE WHEN regexp_matches(regexp_replace(total_amount, '^[\t\n\x0b\f\r \x1c-\x1f\x85\pZ]+|[\t\n\x0b\f\r \x1c-\x1f\x85\pZ]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(total_amount, '^[\t\n\x0b\f\r \x1c-\x1f\x85\pZ]+|[\t\n\x0b\f\r \x1c-\x1f\x85\pZ]+$', '', 'g') AS DOUBLE) END)) >= 100000000, false))) AS BIGINT) AS violations
