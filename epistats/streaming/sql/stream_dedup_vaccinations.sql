SELECT DISTINCT * EXCLUDE (new_vaccine_doses_administered_brand_a, received_at)
FROM vaccinations
WHERE date IS NOT NULL AND location_key IS NOT NULL
