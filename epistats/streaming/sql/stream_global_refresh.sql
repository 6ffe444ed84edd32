-- uses: filled_records, stripped_profiles, prefix_totals, country_centroids
WITH records AS (
    SELECT * REPLACE (
        regexp_replace(country, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS country,
        regexp_replace(country_code, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS country_code,
        fetched_at AS updated_at
    )
    FROM filled_records
), matches AS (
    SELECT
        r.* EXCLUDE (file_id, fetched_at, pos),
        p.* EXCLUDE (profile_id, country, population),
        v.* EXCLUDE (date, prefix, country_code),
        c.country_long,
        c.country_lat
    FROM records r
    LEFT JOIN stripped_profiles p ON p.country = r.country
    LEFT JOIN prefix_totals v ON v.country_code = r.country_code AND v.date = r.date
    LEFT JOIN country_centroids c ON c.country_code = r.country_code
    QUALIFY row_number() OVER (
        PARTITION BY r.country_code, r.date, r.indicator
        ORDER BY r.fetched_at DESC, r.file_id DESC, r.pos, p.profile_id, v.prefix, c.shape_id
    ) = 1
)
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
