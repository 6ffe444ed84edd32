-- uses: weekly_cases, border_neighbours
WITH RECURSIVE onsets AS (
    SELECT country_code, min(date) FILTER (rate_14_day >= 50) AS onset_date
    FROM weekly_cases
    GROUP BY ALL
), reached (country_code, hops, origin_code) USING KEY (country_code) AS (
    SELECT country_code, 0, country_code FROM onsets WHERE onset_date <= '2020-03-11'
    UNION ALL
    SELECT b.neighbour_code, min(r.hops) + 1, min(r.origin_code)
    FROM reached r
    JOIN border_neighbours b USING (country_code)
    WHERE b.neighbour_code NOT IN (SELECT country_code FROM recurring.reached)
    GROUP BY b.neighbour_code
)
SELECT * FROM onsets LEFT JOIN reached USING (country_code)
