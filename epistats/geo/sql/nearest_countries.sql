-- uses: country_points
WITH distances AS (
    SELECT a.country_code, b.country_code AS neighbour_code, 2 * 6371 * asin(least(1, sqrt(
        pow(sin(radians(a.country_lat - b.country_lat) / 2), 2)
        + cos(radians(a.country_lat)) * cos(radians(b.country_lat))
        * pow(sin(radians(a.country_long - b.country_long) / 2), 2)
    ))) AS distance_km
    FROM country_points a JOIN country_points b ON a.country_code <> b.country_code
)
SELECT
    country_code,
    (row_number() OVER (
        PARTITION BY country_code ORDER BY round(distance_km, 6), neighbour_code
    ))::INTEGER AS place,
    neighbour_code,
    distance_km
FROM distances
QUALIFY place <= 3
