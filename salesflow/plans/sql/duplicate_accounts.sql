-- duplicate_accounts: result statement for DuckDB over views named like the landed tables.
WITH RECURSIVE held AS (
  SELECT DISTINCT customer_id, email FROM (
    SELECT customer_id, lower(regexp_replace(email, '^[\t\n\x0b\f\r \x1c-\x1f\x85\pZ]+|[\t\n\x0b\f\r \x1c-\x1f\x85\pZ]+$', '', 'g')) AS email FROM (
      SELECT customer_id, email FROM customer_feed UNION ALL SELECT id, email FROM profile_docs))
  WHERE customer_id IS NOT NULL AND regexp_full_match(email, '[^@\t\n\x0b\f\r \x1c-\x1f\x85\pZ]+@[^@\t\n\x0b\f\r \x1c-\x1f\x85\pZ]+\.[^@\t\n\x0b\f\r \x1c-\x1f\x85\pZ]+\n?')),
linked AS (SELECT a.customer_id AS one, b.customer_id AS other FROM held a JOIN held b USING (email) WHERE a.customer_id != b.customer_id),
reached AS (
  SELECT one, other FROM linked
  UNION SELECT r.one, l.other FROM reached r JOIN linked l ON r.other = l.one),
grouped AS (SELECT one AS customer_id, least(one, min(other)) AS group_id FROM reached GROUP BY one)
SELECT customer_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM grouped
