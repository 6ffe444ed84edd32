-- uses: filled_records, stored_rates
WITH per_file AS (
    SELECT * FROM filled_records
    QUALIFY row_number() OVER (PARTITION BY file_id, country_code, date ORDER BY pos) = 1
), newest AS (
    SELECT * EXCLUDE (file_id, fetched_at, pos) FROM per_file
    QUALIFY row_number() OVER (
        PARTITION BY country_code, date, indicator ORDER BY fetched_at DESC, file_id DESC
    ) = 1
)
SELECT * FROM newest
UNION ALL
SELECT s.* EXCLUDE (row_id)
FROM stored_rates s ANTI JOIN newest USING (country_code, date, indicator)
