-- uses: weekly_series, weekly_cases
SELECT
    c.country_code,
    lag_weeks,
    count(*) AS pairs,
    nullif(corr(c.weekly_count, d.weekly_count), 'NaN') AS correlation
FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS lag_weeks FROM weekly_cases) c
JOIN weekly_series d
    ON d.indicator = 'deaths' AND d.country_code = c.country_code
    AND d.date = c.date + 7 * lag_weeks
GROUP BY ALL
HAVING pairs >= 10
