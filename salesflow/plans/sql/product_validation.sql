-- product_validation: result statement for DuckDB over views named like the landed tables.
WITH prod_v AS (
  SELECT *, CASE
    WHEN product_id IS NULL THEN 'Null product_id'
    WHEN line_no > min(line_no) OVER (PARTITION BY product_id) THEN 'Duplicate product_id'
    WHEN ((category IS NULL OR category IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) OR regexp_replace(category, '^[\t\n\x0b\f\r \x1c-\x1f\x85\pZ]+|[\t\n\x0b\f\r \x1c-\x1f\x85\pZ]+$', '', 'g') = '') THEN 'Null category'
    WHEN coalesce((CASE WHEN regexp_matches(regexp_replace(price, '^[\t\n\x0b\f\r \x1c-\x1f\x85\pZ]+|[\t\n\x0b\f\r \x1c-\x1f\x85\pZ]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(price, '^[\t\n\x0b\f\r \x1c-\x1f\x85\pZ]+|[\t\n\x0b\f\r \x1c-\x1f\x85\pZ]+$', '', 'g') AS DOUBLE) END) < 0, false) THEN 'Negative price'
  END AS rejection_reason FROM product_feed)
SELECT line_no, product_id, rejection_reason IS NULL AS accepted, rejection_reason FROM prod_v
