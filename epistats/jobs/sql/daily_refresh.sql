-- uses: delivered_rows, stored_rates, load_vaccination_files, country_codes
-- uses: stripped_profiles, country_centroids, build_global_table
WITH refreshed AS (
    SELECT NULL AS row_id, * FROM delivered_rows
    UNION ALL
    SELECT s.* FROM stored_rates s ANTI JOIN delivered_rows USING (country_code, date, indicator)
), weeks AS (
    SELECT country_code AS code_as_sent, * REPLACE (
        regexp_replace(country, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS country,
        regexp_replace(country_code, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS country_code,
        TIMESTAMP '2027-01-02' AS updated_at
    )
    FROM refreshed
), days AS (
    SELECT
        date,
        split_part(location_key, '_', 1) AS prefix,
        coalesce(c.country_code, 'not found') AS country_code,
        coalesce(sum(new_persons_vaccinated), 0)::BIGINT AS new_persons_vaccinated,
        coalesce(sum(cumulative_persons_vaccinated), 0)::BIGINT AS cumulative_persons_vaccinated,
        coalesce(sum(new_persons_fully_vaccinated), 0)::BIGINT AS new_persons_fully_vaccinated,
        coalesce(sum(cumulative_persons_fully_vaccinated), 0)::BIGINT
            AS cumulative_persons_fully_vaccinated,
        coalesce(sum(new_vaccine_doses_administered), 0)::BIGINT AS new_vaccine_doses_administered,
        coalesce(sum(cumulative_vaccine_doses_administered), 0)::BIGINT
            AS cumulative_vaccine_doses_administered
    FROM (FROM vaccinations UNION ALL BY NAME FROM load_vaccination_files)
    LEFT JOIN country_codes c ON c.iso2 = split_part(location_key, '_', 1)
    WHERE date IS NOT NULL AND location_key IS NOT NULL
    GROUP BY ALL
), matches AS (
    SELECT
        r.* EXCLUDE (row_id, code_as_sent),
        p.* EXCLUDE (profile_id, country, population),
        v.* EXCLUDE (date, prefix, country_code),
        c.country_long,
        c.country_lat
    FROM weeks r
    LEFT JOIN stripped_profiles p ON p.country IS NOT DISTINCT FROM r.country
    LEFT JOIN days v ON v.country_code = r.country_code AND v.date = r.date
    LEFT JOIN country_centroids c ON c.country_code = r.country_code
    QUALIFY row_number() OVER (
        PARTITION BY coalesce(r.country_code, ''), r.date, coalesce(r.indicator, '')
        ORDER BY r.row_id NULLS FIRST, r.code_as_sent, p.profile_id, v.prefix, c.shape_id
    ) = 1
), batch AS (
    SELECT * REPLACE (
        coalesce(country, '') AS country,
        coalesce(country_code, '') AS country_code,
        coalesce(continent, '') AS continent,
        coalesce(population, 0) AS population,
        coalesce(indicator, '') AS indicator,
        coalesce(source, '') AS source,
        coalesce(note, '') AS note,
        coalesce(rate_14_day, 0) AS rate_14_day,
        coalesce(region, '') AS region,
        coalesce(area_in_sqr_mi, 0) AS area_in_sqr_mi,
        coalesce(populational_density_sqr_mi, '') AS populational_density_sqr_mi,
        coalesce(coastline, '') AS coastline,
        coalesce(net_migration, '') AS net_migration,
        coalesce(infant_mortality_per_1000_births, '') AS infant_mortality_per_1000_births,
        coalesce(gpd_per_capita, 0) AS gpd_per_capita,
        coalesce(literacy_percentage, '') AS literacy_percentage,
        coalesce(phones_per_1000, '') AS phones_per_1000,
        coalesce(arable_percentage, '') AS arable_percentage,
        coalesce(crops_percentage, '') AS crops_percentage,
        coalesce(other_percentage, '') AS other_percentage,
        coalesce(climate_classification, '') AS climate_classification,
        coalesce(birth_rate, '') AS birth_rate,
        coalesce(death_rate, '') AS death_rate,
        coalesce(agriculture_rate, '') AS agriculture_rate,
        coalesce(industry_rate, '') AS industry_rate,
        coalesce(service_rate, '') AS service_rate,
        coalesce(new_persons_vaccinated, 0) AS new_persons_vaccinated,
        coalesce(cumulative_persons_vaccinated, 0) AS cumulative_persons_vaccinated,
        coalesce(new_persons_fully_vaccinated, 0) AS new_persons_fully_vaccinated,
        coalesce(cumulative_persons_fully_vaccinated, 0) AS cumulative_persons_fully_vaccinated,
        coalesce(new_vaccine_doses_administered, 0) AS new_vaccine_doses_administered,
        coalesce(cumulative_vaccine_doses_administered, 0) AS cumulative_vaccine_doses_administered,
        coalesce(country_long, 0) AS country_long,
        coalesce(country_lat, 0) AS country_lat
    )
    FROM matches
)
SELECT * FROM batch
UNION ALL
SELECT t.* FROM build_global_table t ANTI JOIN batch USING (country_code, date, indicator)
