-- uses: country_codes
WITH reports AS (
    SELECT date, location_key, received_at::DATE - date AS delay, [
        new_persons_vaccinated,
        cumulative_persons_vaccinated,
        new_persons_fully_vaccinated,
        cumulative_persons_fully_vaccinated,
        new_vaccine_doses_administered,
        cumulative_vaccine_doses_administered
    ] AS measures
    FROM vaccinations
)
SELECT
    string_split(location_key, '_')[1] AS prefix,
    coalesce(c.country_code, 'not found') AS country_code,
    count(*) AS row_count,
    count(DISTINCT location_key) AS locations,
    count(*) - count(date) AS undated_rows,
    count(*) - count(DISTINCT (date, location_key, measures)) AS repeated_rows,
    count(*) FILTER (list_min(measures) < 0) AS negative_rows,
    count(*) FILTER (delay > 14) AS late_rows,
    max(delay)::INTEGER AS max_delay_days
FROM reports LEFT JOIN country_codes c ON c.iso2 = string_split(location_key, '_')[1]
GROUP BY ALL
