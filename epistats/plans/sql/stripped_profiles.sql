SELECT * REPLACE (
    regexp_replace(country, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS country,
    nullif(gpd_per_capita, 'NaN') AS gpd_per_capita
)
FROM country_profiles
