-- uses: stripped_rates, first_profiles, rollup_vaccinations_top_level, country_points
SELECT
    r.* REPLACE (TIMESTAMP '2027-01-01' AS updated_at),
    p.* EXCLUDE (profile_id, country, population),
    v.* EXCLUDE (date, prefix, country_code, depth, row_count),
    c.country_long,
    c.country_lat
FROM stripped_rates r
LEFT JOIN first_profiles p ON p.country = r.country AND p.country <> ''
LEFT JOIN rollup_vaccinations_top_level v
    ON v.country_code = r.country_code AND v.date = r.date
    AND v.country_code NOT IN ('', 'not found', '-99')
LEFT JOIN country_points c ON c.country_code = r.country_code AND c.country_code <> ''
QUALIFY row_number() OVER (PARTITION BY r.row_id ORDER BY v.prefix) = 1
