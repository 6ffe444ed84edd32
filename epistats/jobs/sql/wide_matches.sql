-- Every combination of a weekly row and its matches, with the ids that order them.
-- uses: stripped_rates, stripped_profiles, prefix_totals, country_centroids
SELECT
    r.* EXCLUDE (row_id) REPLACE (TIMESTAMP '2027-01-01' AS updated_at),
    p.* EXCLUDE (profile_id, country, population),
    v.* EXCLUDE (date, prefix, country_code),
    c.country_long,
    c.country_lat,
    {'week': r.row_id, 'profile': p.profile_id, 'prefix': v.prefix, 'shape': c.shape_id} AS priority
FROM stripped_rates r
LEFT JOIN stripped_profiles p ON p.country IS NOT DISTINCT FROM r.country
LEFT JOIN prefix_totals v ON v.country_code = r.country_code AND v.date = r.date
LEFT JOIN country_centroids c ON c.country_code = r.country_code
