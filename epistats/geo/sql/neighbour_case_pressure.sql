-- uses: weekly_cases, border_neighbours
WITH rated AS (
    SELECT * FROM weekly_cases WHERE rate_14_day IS NOT NULL
)
SELECT
    w.country_code,
    w.date,
    w.rate_14_day,
    count(n.date) AS neighbours,
    sum(n.rate_14_day * n.population) / sum(n.population) AS neighbour_rate
FROM rated w
LEFT JOIN border_neighbours b ON b.country_code = w.country_code
LEFT JOIN rated n ON n.country_code = b.neighbour_code AND n.date = w.date AND n.population > 0
GROUP BY ALL
