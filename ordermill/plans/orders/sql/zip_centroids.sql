SELECT repeat('0', 5 - length(geolocation_zip_code_prefix)) || geolocation_zip_code_prefix AS zip_code_prefix,
    count(*) AS n_points, avg(geolocation_lat) FILTER (NOT isnan(geolocation_lat)) AS lat,
    avg(geolocation_lng) FILTER (NOT isnan(geolocation_lng)) AS lng
FROM geolocation
GROUP BY ALL
