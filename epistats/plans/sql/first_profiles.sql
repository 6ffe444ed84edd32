-- uses: parse_profile_measures
SELECT * FROM parse_profile_measures
QUALIFY row_number() OVER (PARTITION BY country ORDER BY profile_id) = 1
