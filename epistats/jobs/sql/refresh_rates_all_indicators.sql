-- uses: counted_records, stored_rates
WITH candidates AS (
    SELECT *, TIMESTAMP '2027-01-02' AS updated_at FROM counted_records
    UNION ALL BY NAME
    SELECT * FROM stored_rates
), tidy AS (
    SELECT * REPLACE (
        nullif(regexp_replace(country, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '')
            AS country,
        nullif(regexp_replace(country_code, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '')
            AS country_code
    )
    FROM candidates
)
SELECT coalesce(country_code, country) AS reporter, * EXCLUDE (file_id, fetched_at, pos, row_id)
FROM tidy
WHERE reporter IS NOT NULL AND indicator <> ''
QUALIFY row_number() OVER (
    PARTITION BY reporter, date, indicator
    ORDER BY fetched_at DESC NULLS LAST, file_id, pos, updated_at DESC, row_id
) = 1
