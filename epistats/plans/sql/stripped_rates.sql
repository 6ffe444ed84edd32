-- uses: stored_rates
SELECT * REPLACE (
    regexp_replace(country, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS country,
    regexp_replace(country_code, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS country_code
)
FROM stored_rates
