-- uses: stripped_profiles
WITH texts AS (
    SELECT
        profile_id,
        measure,
        regexp_replace(text, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS text
    FROM (
        UNPIVOT country_profiles
        ON COLUMNS(
            * EXCLUDE (profile_id, country, region, population, area_in_sqr_mi, gpd_per_capita)
        )
        INTO NAME measure VALUE text
    )
), numbers AS (
    SELECT profile_id, map(list(measure), list(replace(text, ',', '.')::DOUBLE)) AS number
    FROM texts
    WHERE regexp_full_match(text, '-?[0-9]+([.,][0-9]+)?')
    GROUP BY profile_id
)
SELECT p.* REPLACE (
    regexp_replace(region, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS region,
    number['populational_density_sqr_mi'] AS populational_density_sqr_mi,
    number['coastline'] AS coastline,
    number['net_migration'] AS net_migration,
    number['infant_mortality_per_1000_births'] AS infant_mortality_per_1000_births,
    number['literacy_percentage'] AS literacy_percentage,
    number['phones_per_1000'] AS phones_per_1000,
    number['arable_percentage'] AS arable_percentage,
    number['crops_percentage'] AS crops_percentage,
    number['other_percentage'] AS other_percentage,
    number['climate_classification'] AS climate_classification,
    number['birth_rate'] AS birth_rate,
    number['death_rate'] AS death_rate,
    number['agriculture_rate'] AS agriculture_rate,
    number['industry_rate'] AS industry_rate,
    number['service_rate'] AS service_rate
)
FROM stripped_profiles p LEFT JOIN numbers USING (profile_id)
