SELECT geolocation_zip_code_prefix AS zip_prefix, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng,
       CAST(count(*) AS BIGINT) AS points
FROM zip_points WHERE geolocation_zip_code_prefix IS NOT NULL GROUP BY 1
