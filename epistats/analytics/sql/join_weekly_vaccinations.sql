-- uses: weekly_cases, national_reports
SELECT
    w.country_code,
    w.date,
    w.weekly_count,
    count(DISTINCT n.date)::INTEGER AS days_reported,
    sum(new_persons_vaccinated)::BIGINT AS persons_vaccinated,
    sum(new_persons_fully_vaccinated)::BIGINT AS persons_fully_vaccinated,
    sum(new_vaccine_doses_administered)::BIGINT AS doses_administered
FROM weekly_cases w
LEFT JOIN national_reports n
    ON n.country_code = w.country_code AND n.date BETWEEN w.date - 6 AND w.date
GROUP BY ALL
