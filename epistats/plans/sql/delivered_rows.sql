-- The feed rows that are left once every delivery has been upserted in turn.
-- uses: filled_records
WITH batches AS (
    SELECT * FROM filled_records
    QUALIFY row_number() OVER (
        PARTITION BY fetched_at, country_code, date ORDER BY file_id, pos
    ) = 1
)
SELECT b.* EXCLUDE (file_id, fetched_at, pos)
FROM batches b
ANTI JOIN batches later
    ON later.country_code = b.country_code AND later.date = b.date
    AND later.indicator = b.indicator AND later.fetched_at > b.fetched_at
