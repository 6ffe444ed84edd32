-- uses: weekly_cases, country_points
SELECT
    cell_size,
    (floor(country_long / cell_size) * cell_size)::INTEGER AS cell_long,
    (floor(country_lat / cell_size) * cell_size)::INTEGER AS cell_lat,
    date,
    count(*) AS countries,
    sum(w.weekly_count)::BIGINT AS weekly_count,
    sum(w.population)::BIGINT AS population,
    sum(w.weekly_count) * 100000 / sum(w.population) AS cases_per_100k
FROM weekly_cases w
JOIN (SELECT *, unnest([1, 5, 30]) AS cell_size FROM country_points) USING (country_code)
WHERE w.population > 0
GROUP BY ALL
