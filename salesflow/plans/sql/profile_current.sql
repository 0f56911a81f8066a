-- profile_current: result statement for DuckDB over views named like the landed tables.
SELECT id, __v, email, name.firstname AS firstname, name.lastname AS lastname, address.city AS city
FROM profile_docs QUALIFY row_number() OVER (PARTITION BY id ORDER BY __v DESC) = 1
