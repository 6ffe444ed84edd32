-- Each week beside the counts of the one before it, where that is at most 8 days earlier.
-- uses: weekly_series
SELECT w.*, p.weekly_count AS previous_weekly, p.cumulative_count AS previous_cumulative
FROM weekly_series w
ASOF JOIN weekly_series p
    ON p.country_code = w.country_code AND p.indicator = w.indicator AND p.date < w.date
WHERE w.date - p.date <= 8
