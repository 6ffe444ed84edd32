-- uses: coded_records
SELECT
    country_code,
    indicator,
    date,
    first(count ORDER BY fetched_at, file_id, pos) AS first_count,
    first(count ORDER BY fetched_at DESC, file_id, pos) AS latest_count,
    min(fetched_at) AS first_seen,
    max(fetched_at) AS last_seen
FROM (SELECT *, TRY_CAST(trunc(weekly_count) AS BIGINT) AS count FROM coded_records)
WHERE count IS NOT NULL
GROUP BY ALL
HAVING abs(latest_count - first_count) >= greatest(10, abs(first_count) / 10)
