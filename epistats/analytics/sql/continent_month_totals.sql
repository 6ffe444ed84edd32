-- uses: continent_weeks
SELECT
    ['continent_month', 'continent', 'month', 'all'][grouping(continent, month) + 1] AS level,
    indicator,
    continent,
    month,
    sum(weekly_count)::BIGINT AS total_count,
    count(DISTINCT country_code) AS countries
FROM (SELECT *, date_trunc('month', date)::DATE AS month FROM continent_weeks)
GROUP BY indicator, CUBE (continent, month)
