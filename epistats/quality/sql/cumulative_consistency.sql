-- uses: consecutive_weeks, weekly_series
SELECT
    country_code,
    indicator,
    date,
    cumulative_count,
    previous_cumulative AS previous_count,
    cumulative_count - previous_cumulative - weekly_count AS difference,
    cumulative_count < previous_cumulative AS decreased,
    (
        SELECT sum(e.weekly_count)::BIGINT FROM weekly_series e
        WHERE e.country_code = w.country_code AND e.indicator = w.indicator AND e.date <= w.date
    ) AS rebuilt_count
FROM consecutive_weeks w
WHERE decreased OR difference <> 0
