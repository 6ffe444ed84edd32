-- uses: daily_doses
SELECT
    *,
    (count(*) OVER recent)::INTEGER AS days_reported,
    avg(doses) OVER recent AS average_doses,
    (sum(doses) OVER (PARTITION BY location_key ORDER BY date))::BIGINT AS running_doses
FROM daily_doses
WINDOW recent AS (PARTITION BY location_key ORDER BY date RANGE INTERVAL 6 DAYS PRECEDING)
