-- uses: daily_doses
WITH RECURSIVE passed_up AS (
    SELECT *, false AS derived FROM daily_doses
    UNION ALL
    SELECT regexp_replace(c.location_key, '_[^_]*$', ''), c.date, c.doses, true
    FROM passed_up c
    ANTI JOIN daily_doses p
        ON p.date = c.date AND p.location_key = regexp_replace(c.location_key, '_[^_]*$', '')
    WHERE contains(c.location_key, '_')
)
SELECT location_key, date, sum(doses)::BIGINT AS doses, derived FROM passed_up GROUP BY ALL
