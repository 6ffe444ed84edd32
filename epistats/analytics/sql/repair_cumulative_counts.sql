-- uses: weekly_series
WITH trusted AS (
    SELECT * FROM weekly_series WHERE cumulative_count > 0
    WINDOW in_time AS (PARTITION BY country_code, indicator ORDER BY date)
    QUALIFY cumulative_count >= lag(cumulative_count, 1, 0) OVER in_time
        OR cumulative_count >= lag(cumulative_count, 2) OVER in_time
        OR lead(cumulative_count) OVER in_time < lag(cumulative_count) OVER in_time
), lowered AS (
    SELECT w.country_code, w.indicator, w.date, min(later.cumulative_count) AS total
    FROM trusted w JOIN trusted later USING (country_code, indicator)
    WHERE later.date >= w.date
    GROUP BY ALL
)
SELECT
    w.country_code,
    w.indicator,
    w.date,
    weekly_count,
    cumulative_count,
    coalesce(total, 0) AS repaired_cumulative_count,
    coalesce(total, 0) - coalesce(lag(total) OVER in_time, 0) AS repaired_weekly_count
FROM weekly_series w
ASOF LEFT JOIN lowered l
    ON l.country_code = w.country_code AND l.indicator = w.indicator AND l.date <= w.date
WINDOW in_time AS (PARTITION BY w.country_code, w.indicator ORDER BY w.date)
