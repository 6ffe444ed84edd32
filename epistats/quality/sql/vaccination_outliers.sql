SELECT
    location_key,
    date,
    received_at,
    new_vaccine_doses_administered AS doses,
    median(new_vaccine_doses_administered) OVER same_month AS median_doses
FROM vaccinations
WHERE date IS NOT NULL AND location_key IS NOT NULL AND doses > 0
WINDOW same_month AS (PARTITION BY location_key, year(date), month(date))
QUALIFY count(*) OVER same_month >= 7 AND doses > 10 * median_doses
