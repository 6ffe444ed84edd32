-- uses: load_vaccination_files, country_codes
SELECT
    date,
    split_part(location_key, '_', 1) AS prefix,
    coalesce(c.country_code, 'not found') AS country_code,
    count(*) AS row_count,
    count(DISTINCT file_id) AS files,
    coalesce(sum(new_persons_vaccinated), 0)::BIGINT AS new_persons_vaccinated,
    coalesce(sum(cumulative_persons_vaccinated), 0)::BIGINT AS cumulative_persons_vaccinated,
    coalesce(sum(new_persons_fully_vaccinated), 0)::BIGINT AS new_persons_fully_vaccinated,
    coalesce(sum(cumulative_persons_fully_vaccinated), 0)::BIGINT
        AS cumulative_persons_fully_vaccinated,
    coalesce(sum(new_vaccine_doses_administered), 0)::BIGINT AS new_vaccine_doses_administered,
    coalesce(sum(cumulative_vaccine_doses_administered), 0)::BIGINT
        AS cumulative_vaccine_doses_administered,
    max(fetched_at) AS last_fetched_at
FROM load_vaccination_files
JOIN vaccination_files USING (file_id)
LEFT JOIN country_codes c ON iso2 = split_part(location_key, '_', 1)
WHERE date IS NOT NULL AND location_key IS NOT NULL
GROUP BY ALL
