-- avg_price_by_category: result statement for DuckDB over views named like the landed tables.
WITH ok AS (
  SELECT pull_id, fetched_at, body FROM catalogue_pulls
  WHERE http_status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'
    AND NOT EXISTS (SELECT 1 FROM unnest(CAST(json_extract(body, '$[*]') AS JSON[])) AS t(e) WHERE json_type(e) <> 'OBJECT')),
pos AS (SELECT pull_id, fetched_at, body, unnest(generate_series(0, CAST(json_array_length(body) AS BIGINT) - 1)) AS position FROM ok),
parsed AS (
  SELECT pull_id, fetched_at, CAST(position AS INTEGER) AS position,
    TRY_CAST(json_extract_string(body, '$[' || position || '].id') AS BIGINT) AS product_id, json_extract_string(body, '$[' || position || '].title') AS title,
    CASE WHEN regexp_matches(json_extract_string(body, '$[' || position || '].price'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(json_extract_string(body, '$[' || position || '].price') AS DOUBLE) END AS price,
    json_extract_string(body, '$[' || position || '].description') AS description, json_extract_string(body, '$[' || position || '].category') AS category, json_extract_string(body, '$[' || position || '].image') AS image,
    TRY_CAST(json_extract_string(body, '$[' || position || '].rating.rate') AS DOUBLE) AS rate, TRY_CAST(json_extract_string(body, '$[' || position || '].rating.count') AS BIGINT) AS rating_count
  FROM pos),
ingest AS (SELECT pull_id, position, fetched_at, product_id, regexp_replace(title, '^[\t\n\x0b\f\r \x1c-\x1f\x85\pZ]+|[\t\n\x0b\f\r \x1c-\x1f\x85\pZ]+$', '', 'g') AS title, price, category FROM parsed),
cur AS (SELECT product_id, title, price, category, fetched_at AS updated_at FROM ingest WHERE product_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY fetched_at DESC, pull_id DESC, position DESC) = 1)
SELECT category, avg(price) AS avg_price FROM cur GROUP BY category
