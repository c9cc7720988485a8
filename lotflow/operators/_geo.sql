, coords AS (SELECT city_key AS k, lat AS klat, lon AS klon FROM city_coords)
, pts AS (SELECT * FROM ev WHERE batch_id IS NOT NULL AND city IS NOT NULL)
