-- uses: weekly_series, consecutive_weeks
SELECT
    w.country_code,
    w.indicator,
    w.date,
    w.weekly_count,
    previous_weekly AS previous_count,
    if(previous_weekly > 0, 100 * (w.weekly_count - previous_weekly) / previous_weekly, NULL)
        AS growth_pct,
    avg(w.weekly_count) OVER (
        PARTITION BY w.country_code, w.indicator ORDER BY w.date RANGE INTERVAL 27 DAYS PRECEDING
    ) AS mean_4_weeks
FROM weekly_series w LEFT JOIN consecutive_weeks USING (row_id)
