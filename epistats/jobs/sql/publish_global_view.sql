-- uses: refresh_global_table
SELECT
    indicator,
    updated_at,
    count(*) AS row_count,
    count(DISTINCT country) AS countries,
    min(date) AS first_date,
    max(date) AS last_date
FROM refresh_global_table
GROUP BY ALL
