-- uses: coded_records, stripped_rates
WITH candidates AS (
    SELECT *, fetched_at AS known_since, 'feed' AS origin FROM coded_records
    UNION ALL BY NAME
    SELECT *, updated_at AS known_since, 'stored' AS origin FROM stripped_rates
)
SELECT
    country_code,
    indicator,
    date,
    coalesce(TRY_CAST(trunc(weekly_count) AS BIGINT), 0) AS weekly_count,
    coalesce(TRY_CAST(trunc(cumulative_count) AS BIGINT), 0) AS cumulative_count,
    known_since,
    origin
FROM candidates
WHERE known_since <= '2021-08-20' AND country_code <> '' AND indicator IN ('cases', 'deaths')
QUALIFY row_number() OVER (
    PARTITION BY country_code, indicator, date
    ORDER BY known_since DESC, origin, file_id, pos, row_id
) = 1
