-- uses: counted_records
SELECT * EXCLUDE (file_id, fetched_at, pos), TIMESTAMP '2027-01-01' AS updated_at
FROM counted_records
QUALIFY row_number() OVER (
    PARTITION BY country_code, date ORDER BY fetched_at DESC, file_id, pos
) = 1
