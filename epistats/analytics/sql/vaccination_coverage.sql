-- uses: weekly_cases, national_reports
WITH reports AS (
    SELECT
        country_code,
        date AS reported_on,
        max(cumulative_persons_fully_vaccinated) AS fully_vaccinated
    FROM national_reports
    WHERE date IS NOT NULL AND cumulative_persons_fully_vaccinated IS NOT NULL
    GROUP BY ALL
)
SELECT
    w.country_code,
    date,
    rate_14_day,
    reported_on,
    fully_vaccinated,
    if(population > 0, 100 * fully_vaccinated / population, NULL) AS coverage_pct
FROM weekly_cases w
ASOF LEFT JOIN reports r ON r.country_code = w.country_code AND reported_on <= date
