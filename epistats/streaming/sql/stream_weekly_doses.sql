SELECT
    location_key,
    date_trunc('week', date)::DATE AS week_start,
    count(*) FILTER (NOT late) AS reports,
    coalesce(sum(new_vaccine_doses_administered) FILTER (NOT late), 0)::BIGINT AS doses,
    count(*) FILTER (late) AS late_reports,
    coalesce(sum(new_vaccine_doses_administered) FILTER (late), 0)::BIGINT AS late_doses
FROM (SELECT *, received_at::DATE - date > 14 AS late FROM vaccinations)
WHERE date IS NOT NULL AND NOT contains(location_key, '_')
GROUP BY ALL
