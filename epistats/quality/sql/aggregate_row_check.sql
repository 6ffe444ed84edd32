-- uses: weekly_series, stripped_rates
WITH aggregates AS (
    SELECT * FROM stripped_rates
    WHERE country = 'EU/EEA (total)' AND indicator IN ('cases', 'deaths')
    QUALIFY row_number() OVER (PARTITION BY indicator, date ORDER BY row_id) = 1
)
SELECT
    a.indicator,
    a.date,
    a.weekly_count AS reported_count,
    count(m.row_id) AS members,
    coalesce(sum(m.weekly_count), 0)::BIGINT AS member_count,
    reported_count - member_count AS difference
FROM aggregates a
LEFT JOIN weekly_series m
    ON m.indicator = a.indicator AND m.date = a.date AND m.continent = a.continent
    AND m.continent <> '' AND m.country IS DISTINCT FROM 'EU/EEA (total)'
GROUP BY a.indicator, a.date, a.weekly_count
