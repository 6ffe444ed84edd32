-- uses: country_burdens
WITH numbered AS (
    SELECT
        *, row_number() OVER (ORDER BY gpd_per_capita, country) - 1 AS number, count(*) OVER () AS n
    FROM country_burdens
    WHERE gpd_per_capita > 0
)
SELECT
    (1 + 5 * number // n)::INTEGER AS quintile,
    count(*) AS countries,
    min(gpd_per_capita) AS min_gdp,
    max(gpd_per_capita) AS max_gdp,
    avg(burden) AS mean_burden,
    median(burden) AS median_burden
FROM numbered
GROUP BY ALL
