-- uses: stripped_rates, national_reports
WITH goals AS (
    SELECT country_code, max(population) AS population, unnest([10, 25, 50, 70]) AS milestone_pct
    FROM stripped_rates
    WHERE country_code <> '' AND population > 0
    GROUP BY country_code
)
SELECT
    country_code,
    milestone_pct,
    min(date) FILTER (cumulative_persons_vaccinated * 100 >= milestone_pct * population)
        AS reached_on,
    (reached_on - min(date))::INTEGER AS days_taken
FROM goals JOIN national_reports USING (country_code)
WHERE date IS NOT NULL AND cumulative_persons_vaccinated > 0
GROUP BY country_code, milestone_pct
