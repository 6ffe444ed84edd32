-- uses: counted_records
SELECT * REPLACE (
    coalesce(country, '') AS country,
    coalesce(country_code, '') AS country_code,
    coalesce(continent, '') AS continent,
    coalesce(population, 0) AS population,
    coalesce(indicator, '') AS indicator,
    coalesce(source, '') AS source,
    coalesce(rate_14_day, 0) AS rate_14_day
), TIMESTAMP '2027-01-02' AS updated_at
FROM counted_records
