-- uses: wide_matches, build_global_table
WITH filled AS (
    SELECT * REPLACE (
        TIMESTAMP '2027-01-02' AS updated_at,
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
    FROM wide_matches
), batch AS (
    SELECT * EXCLUDE (priority) FROM filled
    QUALIFY row_number() OVER (PARTITION BY country_code, date, indicator ORDER BY priority) = 1
)
SELECT * FROM batch
UNION ALL
SELECT t.* FROM build_global_table t ANTI JOIN batch USING (country_code, date, indicator)
