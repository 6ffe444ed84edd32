-- uses: stripped_rates, stripped_profiles, rollup_vaccinations
WITH reporters AS (
    SELECT country, country_code, count(*) AS row_count, count(*) FILTER (EXISTS (
        FROM rollup_vaccinations v WHERE v.country_code = r.country_code AND v.date = r.date
    )) AS rows_with_vaccinations
    FROM stripped_rates r
    GROUP BY country, country_code
)
SELECT
    country,
    country_code,
    row_count,
    (SELECT count(*) FROM stripped_profiles p WHERE p.country IS NOT DISTINCT FROM r.country)
        AS profile_matches,
    (SELECT count(*) FROM country_shapes WHERE iso_a3 = r.country_code) AS shape_matches,
    rows_with_vaccinations
FROM reporters r
