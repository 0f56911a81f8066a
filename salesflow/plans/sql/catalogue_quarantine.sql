-- catalogue_quarantine: pulls whose status is not 200 or whose body is not a JSON array of objects.
SELECT pull_id, fetched_at, http_status,
  CASE WHEN http_status <> 200 THEN 'HTTP status ' || CAST(http_status AS VARCHAR)
       ELSE 'Body is not a JSON array of objects' END AS reason
FROM catalogue_pulls
WHERE http_status <> 200 OR NOT json_valid(body) OR json_type(body) <> 'ARRAY'
   OR EXISTS (SELECT 1 FROM unnest(CAST(json_extract(body, '$[*]') AS JSON[])) AS t(e) WHERE json_type(e) <> 'OBJECT')
