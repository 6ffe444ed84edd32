-- uses: placed_reports
SELECT
    date,
    prefix,
    country_code,
    coalesce(sum(new_persons_vaccinated), 0)::BIGINT AS new_persons_vaccinated,
    coalesce(sum(cumulative_persons_vaccinated), 0)::BIGINT AS cumulative_persons_vaccinated,
    coalesce(sum(new_persons_fully_vaccinated), 0)::BIGINT AS new_persons_fully_vaccinated,
    coalesce(sum(cumulative_persons_fully_vaccinated), 0)::BIGINT
        AS cumulative_persons_fully_vaccinated,
    coalesce(sum(new_vaccine_doses_administered), 0)::BIGINT AS new_vaccine_doses_administered,
    coalesce(sum(cumulative_vaccine_doses_administered), 0)::BIGINT
        AS cumulative_vaccine_doses_administered
FROM placed_reports
GROUP BY ALL
