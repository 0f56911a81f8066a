-- customer_validation: result statement for DuckDB over views named like the landed tables.
WITH cust_v AS (
  SELECT *, CASE
    WHEN customer_id IS NULL THEN 'Null customer_id'
    WHEN line_no > min(line_no) OVER (PARTITION BY customer_id) THEN 'Duplicate customer_id'
    WHEN ((email IS NULL OR email IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) OR regexp_replace(email, '^[\t\n\x0b\f\r \x1c-\x1f\x85\pZ]+|[\t\n\x0b\f\r \x1c-\x1f\x85\pZ]+$', '', 'g') = '') THEN 'Null or empty email'
    WHEN NOT coalesce(regexp_full_match(email, '[^@\t\n\x0b\f\r \x1c-\x1f\x85\pZ]+@[^@\t\n\x0b\f\r \x1c-\x1f\x85\pZ]+\.[^@\t\n\x0b\f\r \x1c-\x1f\x85\pZ]+\n?'), false) THEN 'Malformed email'
  END AS rejection_reason FROM customer_feed)
SELECT line_no, customer_id, rejection_reason IS NULL AS accepted, rejection_reason FROM cust_v
