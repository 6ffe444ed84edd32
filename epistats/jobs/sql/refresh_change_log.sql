-- uses: delivered_rows, stored_rates
WITH previous AS (
    SELECT *, count(*) OVER upsert_key AS replaced_rows
    FROM stored_rates
    WINDOW upsert_key AS (PARTITION BY country_code, date, indicator)
    QUALIFY row_id = min(row_id) OVER upsert_key
), same AS (
    SELECT * EXCLUDE (updated_at) FROM delivered_rows
    INTERSECT
    SELECT * EXCLUDE (row_id, updated_at, replaced_rows) FROM previous
)
SELECT
    country_code,
    date,
    indicator,
    CASE
        WHEN o.row_id IS NULL THEN 'inserted'
        WHEN same.year_week IS NULL THEN 'updated'
        ELSE 'unchanged'
    END AS change,
    coalesce(replaced_rows, 0) AS replaced_rows,
    o.weekly_count AS old_weekly_count,
    n.weekly_count AS new_weekly_count,
    o.cumulative_count AS old_cumulative_count,
    n.cumulative_count AS new_cumulative_count
FROM delivered_rows n
LEFT JOIN previous o USING (country_code, date, indicator)
LEFT JOIN same USING (country_code, date, indicator)
