-- sales_report: result statement for DuckDB over views named like the landed tables.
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
, rev AS (
  SELECT p.category, CAST(sum(o.total_amount) AS DECIMAL(20,2)) AS total_revenue
  FROM t_orders o JOIN t_products p ON o.product_id = p.product_id WHERE o.status = 'completed' GROUP BY p.category),
top AS (
  SELECT c.customer_id, c.name, CAST(sum(o.total_amount) AS DECIMAL(20,2)) AS total_spent
  FROM t_orders o JOIN t_customers c ON o.customer_id = c.customer_id WHERE o.status = 'completed'
  GROUP BY c.customer_id, c.name ORDER BY total_spent DESC NULLS FIRST, c.customer_id LIMIT 5),
sts AS (SELECT status, count(*) AS order_count FROM t_orders GROUP BY status),
mm AS (SELECT strftime(order_date, '%Y-%m') AS month, CAST(sum(total_amount) AS DECIMAL(20,2)) AS monthly_revenue
  FROM t_orders WHERE status = 'completed' GROUP BY 1),
mom AS (SELECT month, monthly_revenue, lag(monthly_revenue) OVER (ORDER BY month ASC NULLS LAST) AS prev_month_revenue FROM mm),
body AS (
  SELECT 1 AS section_no, row_number() OVER (ORDER BY total_revenue DESC NULLS FIRST, category ASC NULLS FIRST) + 2 AS line_no,
    (CASE WHEN category IS NULL THEN '' WHEN regexp_matches(CAST(category AS VARCHAR), '[,"\r\n]') THEN '"' || replace(CAST(category AS VARCHAR), '"', '""') || '"' ELSE CAST(category AS VARCHAR) END) || ',' || (CASE WHEN total_revenue IS NULL THEN '' WHEN regexp_matches(CAST(total_revenue AS VARCHAR), '[,"\r\n]') THEN '"' || replace(CAST(total_revenue AS VARCHAR), '"', '""') || '"' ELSE CAST(total_revenue AS VARCHAR) END) AS line FROM rev
  UNION ALL
  SELECT 2, row_number() OVER (ORDER BY total_spent DESC NULLS FIRST, customer_id) + 2,
    (CASE WHEN customer_id IS NULL THEN '' WHEN regexp_matches(CAST(customer_id AS VARCHAR), '[,"\r\n]') THEN '"' || replace(CAST(customer_id AS VARCHAR), '"', '""') || '"' ELSE CAST(customer_id AS VARCHAR) END) || ',' || (CASE WHEN name IS NULL THEN '' WHEN regexp_matches(CAST(name AS VARCHAR), '[,"\r\n]') THEN '"' || replace(CAST(name AS VARCHAR), '"', '""') || '"' ELSE CAST(name AS VARCHAR) END) || ',' || (CASE WHEN total_spent IS NULL THEN '' WHEN regexp_matches(CAST(total_spent AS VARCHAR), '[,"\r\n]') THEN '"' || replace(CAST(total_spent AS VARCHAR), '"', '""') || '"' ELSE CAST(total_spent AS VARCHAR) END) FROM top
  UNION ALL
  SELECT 3, row_number() OVER (ORDER BY order_count DESC, status ASC NULLS FIRST) + 2,
    (CASE WHEN status IS NULL THEN '' WHEN regexp_matches(CAST(status AS VARCHAR), '[,"\r\n]') THEN '"' || replace(CAST(status AS VARCHAR), '"', '""') || '"' ELSE CAST(status AS VARCHAR) END) || ',' || (CASE WHEN order_count IS NULL THEN '' WHEN regexp_matches(CAST(order_count AS VARCHAR), '[,"\r\n]') THEN '"' || replace(CAST(order_count AS VARCHAR), '"', '""') || '"' ELSE CAST(order_count AS VARCHAR) END) FROM sts
  UNION ALL
  SELECT 4, row_number() OVER (ORDER BY month ASC NULLS LAST) + 2,
    (CASE WHEN month IS NULL THEN '' WHEN regexp_matches(CAST(month AS VARCHAR), '[,"\r\n]') THEN '"' || replace(CAST(month AS VARCHAR), '"', '""') || '"' ELSE CAST(month AS VARCHAR) END) || ',' || (CASE WHEN monthly_revenue IS NULL THEN '' WHEN regexp_matches(CAST(monthly_revenue AS VARCHAR), '[,"\r\n]') THEN '"' || replace(CAST(monthly_revenue AS VARCHAR), '"', '""') || '"' ELSE CAST(monthly_revenue AS VARCHAR) END) || ',' || (CASE WHEN prev_month_revenue IS NULL THEN '' WHEN regexp_matches(CAST(prev_month_revenue AS VARCHAR), '[,"\r\n]') THEN '"' || replace(CAST(prev_month_revenue AS VARCHAR), '"', '""') || '"' ELSE CAST(prev_month_revenue AS VARCHAR) END) || ',' ||
    (CASE WHEN CAST(round((monthly_revenue - prev_month_revenue) * 100 / nullif(prev_month_revenue, 0), 2) AS DECIMAL(38,2)) IS NULL THEN '' WHEN regexp_matches(CAST(CAST(round((monthly_revenue - prev_month_revenue) * 100 / nullif(prev_month_revenue, 0), 2) AS DECIMAL(38,2)) AS VARCHAR), '[,"\r\n]') THEN '"' || replace(CAST(CAST(round((monthly_revenue - prev_month_revenue) * 100 / nullif(prev_month_revenue, 0), 2) AS DECIMAL(38,2)) AS VARCHAR), '"', '""') || '"' ELSE CAST(CAST(round((monthly_revenue - prev_month_revenue) * 100 / nullif(prev_month_revenue, 0), 2) AS DECIMAL(38,2)) AS VARCHAR) END) FROM mom),
heads AS (
  SELECT * FROM (VALUES
    (1, 1, '=== Revenue by Product Category ==='), (1, 2, 'category,total_revenue'),
    (2, 1, '=== Top 5 Customers by Spend ==='), (2, 2, 'customer_id,name,total_spent'),
    (3, 1, '=== Orders Count by Status ==='), (3, 2, 'status,order_count'),
    (4, 1, '=== Month-over-Month Revenue Change ==='), (4, 2, 'month,monthly_revenue,prev_month_revenue,revenue_change_pct'))
    AS h(section_no, line_no, line)),
blanks AS (
  SELECT s AS section_no, (SELECT count(*) FROM body b WHERE b.section_no = s) + 3 AS line_no, '' AS line
  FROM (VALUES (1), (2), (3)) AS t(s))
SELECT CAST(section_no AS INTEGER) AS section_no, CAST(line_no AS INTEGER) AS line_no, line
FROM (SELECT * FROM heads UNION ALL SELECT * FROM body UNION ALL SELECT * FROM blanks)
