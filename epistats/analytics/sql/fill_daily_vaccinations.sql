-- uses: placed_reports
WITH reports AS (
    SELECT location_key, date AS reported_on, max(cumulative_persons_vaccinated) AS persons
    FROM placed_reports
    WHERE cumulative_persons_vaccinated IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT
        location_key,
        unnest(generate_series(min(reported_on), max(reported_on), INTERVAL 1 DAY))::DATE AS date
    FROM reports
    GROUP BY location_key
)
SELECT
    c.location_key,
    date,
    persons AS cumulative_persons_vaccinated,
    reported_on,
    reported_on < date AS carried
FROM calendar c ASOF JOIN reports r ON r.location_key = c.location_key AND reported_on <= date
