-- uses: filled_records, stored_rates
WITH batches AS (
    SELECT *, fetched_at::DATE = DATE '2021-08-23' AS is_withdrawn FROM filled_records
    QUALIFY row_number() OVER (
        PARTITION BY fetched_at, country_code, date ORDER BY file_id, pos
    ) = 1
), last_written AS (
    SELECT DISTINCT ON (country_code, date, indicator) * FROM batches ORDER BY fetched_at DESC
), remaining AS (
    SELECT DISTINCT ON (country_code, date, indicator) *
    FROM batches WHERE NOT is_withdrawn ORDER BY fetched_at DESC
), history AS (
    SELECT DISTINCT ON (country_code, date, indicator)
        *, count(*) OVER (PARTITION BY country_code, date, indicator) AS copies
    FROM stored_rates ORDER BY row_id
)
SELECT
    country_code,
    date,
    indicator,
    CASE
        WHEN r.fetched_at IS NOT NULL THEN 'earlier_delivery'
        WHEN copies IS NOT NULL THEN 'stored'
        ELSE 'deleted'
    END AS action,
    w.weekly_count AS withdrawn_weekly_count,
    w.cumulative_count AS withdrawn_cumulative_count,
    r.fetched_at AS restored_from,
    if(r.fetched_at IS NULL, coalesce(copies, 0), 1) AS restored_rows,
    coalesce(r.weekly_count, h.weekly_count) AS weekly_count,
    coalesce(r.cumulative_count, h.cumulative_count) AS cumulative_count
FROM last_written w
LEFT JOIN remaining r USING (country_code, date, indicator)
LEFT JOIN history h USING (country_code, date, indicator)
WHERE w.is_withdrawn
