-- uses: country_codes
SELECT
    v.*,
    split_part(location_key, '_', 1) AS prefix,
    coalesce(c.country_code, 'not found') AS country_code
FROM vaccinations v
LEFT JOIN country_codes c ON c.iso2 = split_part(location_key, '_', 1)
WHERE date IS NOT NULL AND location_key IS NOT NULL
