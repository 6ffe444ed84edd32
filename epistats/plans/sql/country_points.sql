-- uses: country_centroids
SELECT country_code, country_long, country_lat
FROM country_centroids
WHERE country_code <> '-99' AND country_long IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY country_code ORDER BY shape_id) = 1
