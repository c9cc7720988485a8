-- Every distinct conformed city with gazetteer coordinates, else the fallback point (20.5937, 78.9629).
-- include: geo
, c AS (SELECT DISTINCT city, regexp_replace(lower(city), '[^a-z]', '', 'g') AS city_key FROM ev WHERE city IS NOT NULL)
SELECT city, city_key, coalesce(klat, 20.5937) AS lat, coalesce(klon, 78.9629) AS lon, k IS NOT NULL AS geocoded
FROM c LEFT JOIN coords ON c.city_key = coords.k
