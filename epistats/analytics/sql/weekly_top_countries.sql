-- uses: continent_weeks
SELECT
    continent,
    date,
    (row_number() OVER (
        PARTITION BY continent, date ORDER BY rate_14_day DESC, country_code
    ))::INTEGER AS place,
    country_code,
    rate_14_day
FROM continent_weeks
WHERE indicator = 'cases' AND continent IS NOT NULL AND rate_14_day > 0
QUALIFY place <= 3
