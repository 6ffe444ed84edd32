-- uses: weekly_series
SELECT * REPLACE (
    nullif(regexp_replace(continent, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '') AS continent
)
FROM weekly_series
