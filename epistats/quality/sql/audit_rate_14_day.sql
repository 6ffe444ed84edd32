-- uses: consecutive_weeks
SELECT
    country_code,
    indicator,
    date,
    rate_14_day AS reported_rate,
    (weekly_count::HUGEINT + previous_weekly) * 100000 / population AS computed_rate
FROM consecutive_weeks
WHERE population > 0 AND (reported_rate IS NULL OR abs(reported_rate - computed_rate) > 0.01)
