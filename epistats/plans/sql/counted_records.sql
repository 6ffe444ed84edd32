-- uses: dated_records
SELECT * REPLACE (
    coalesce(TRY_CAST(trunc(weekly_count) AS BIGINT), 0) AS weekly_count,
    coalesce(TRY_CAST(trunc(cumulative_count) AS BIGINT), 0) AS cumulative_count
)
FROM dated_records
