-- uses: daily_doses
SELECT
    p.location_key,
    p.date,
    p.doses AS own_doses,
    sum(c.doses)::BIGINT AS child_doses,
    count(*) AS children,
    own_doses - child_doses AS difference
FROM daily_doses p
JOIN daily_doses c
    ON c.date = p.date AND regexp_replace(c.location_key, '_[^_]*$', '') = p.location_key
WHERE contains(c.location_key, '_')
GROUP BY p.location_key, p.date, p.doses
HAVING p.doses <> sum(c.doses)
