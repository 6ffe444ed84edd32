-- uses: dated_records
SELECT *
FROM (
    SELECT * REPLACE (
        regexp_replace(country_code, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS country_code
    )
    FROM dated_records
)
WHERE country_code <> '' AND indicator IN ('cases', 'deaths')
