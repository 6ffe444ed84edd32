-- uses: weekly_series
SELECT
    country_code,
    indicator,
    date AS last_date,
    lead(date) OVER (PARTITION BY country_code, indicator ORDER BY date) AS next_date,
    (coalesce(next_date, max(date) OVER ()) - date)::INTEGER AS gap_days
FROM weekly_series
QUALIFY gap_days > 8
