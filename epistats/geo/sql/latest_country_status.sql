-- uses: weekly_series, country_points
SELECT
    country_code, indicator, country, date, weekly_count, cumulative_count, rate_14_day,
    (max(date) OVER () - date)::INTEGER AS days_behind,
    country_long, country_lat
FROM weekly_series LEFT JOIN country_points USING (country_code)
QUALIFY date = max(date) OVER (PARTITION BY country_code, indicator)
