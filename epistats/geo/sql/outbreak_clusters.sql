-- uses: weekly_cases, border_neighbours
WITH RECURSIVE hot AS (
    SELECT date, country_code, weekly_count FROM weekly_cases WHERE rate_14_day >= 150
), reach AS (
    SELECT date, country_code, country_code AS start FROM hot
    UNION
    SELECT r.date, h.country_code, r.start
    FROM reach r
    JOIN border_neighbours b USING (country_code)
    JOIN hot h ON h.date = r.date AND h.country_code = b.neighbour_code
    WHERE r.start < h.country_code
), members AS (
    SELECT date, country_code, min(start) AS cluster_code FROM reach GROUP BY ALL
)
SELECT
    members.*,
    count(*) OVER together AS cluster_size,
    (sum(weekly_count) OVER together)::BIGINT AS cluster_cases
FROM members JOIN hot USING (date, country_code)
WINDOW together AS (PARTITION BY date, cluster_code)
