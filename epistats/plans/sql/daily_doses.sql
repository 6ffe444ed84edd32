SELECT location_key, date, sum(new_vaccine_doses_administered)::BIGINT AS doses
FROM vaccinations
WHERE date IS NOT NULL AND location_key IS NOT NULL AND new_vaccine_doses_administered IS NOT NULL
GROUP BY ALL
