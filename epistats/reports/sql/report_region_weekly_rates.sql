-- uses: consecutive_weeks, first_profiles
SELECT
    region,
    indicator,
    date,
    count(*) AS countries,
    sum(weekly_count + previous_weekly)::BIGINT AS count_14_day,
    sum(w.population)::BIGINT AS population,
    sum(weekly_count + previous_weekly) * 100000 / sum(w.population) AS rate_14_day
FROM consecutive_weeks w LEFT JOIN first_profiles USING (country)
WHERE w.population > 0 AND country IS DISTINCT FROM 'EU/EEA (total)'
GROUP BY ALL
