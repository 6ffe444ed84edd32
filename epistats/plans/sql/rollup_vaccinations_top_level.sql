-- uses: placed_reports
WITH highest AS (
    SELECT *, (len(string_split(location_key, '_')) - 1)::INTEGER AS depth
    FROM placed_reports
    QUALIFY depth = min(depth) OVER (PARTITION BY date, prefix)
)
SELECT
    date,
    prefix,
    country_code,
    depth,
    count(*) AS row_count,
    sum(new_persons_vaccinated)::BIGINT AS new_persons_vaccinated,
    sum(cumulative_persons_vaccinated)::BIGINT AS cumulative_persons_vaccinated,
    sum(new_persons_fully_vaccinated)::BIGINT AS new_persons_fully_vaccinated,
    sum(cumulative_persons_fully_vaccinated)::BIGINT AS cumulative_persons_fully_vaccinated,
    sum(new_vaccine_doses_administered)::BIGINT AS new_vaccine_doses_administered,
    sum(cumulative_vaccine_doses_administered)::BIGINT AS cumulative_vaccine_doses_administered
FROM highest
GROUP BY ALL
