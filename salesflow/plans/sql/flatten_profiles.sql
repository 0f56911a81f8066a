-- flatten_profiles: result statement for DuckDB over views named like the landed tables.
SELECT address.geolocation.lat AS address__geolocation__lat, address.geolocation.long AS address__geolocation__long,
  address.city AS address__city, address.street AS address__street, address.number AS address__number, address.zipcode AS address__zipcode,
  id, email, username, password, name.firstname AS name__firstname, name.lastname AS name__lastname, phone, __v FROM profile_docs
