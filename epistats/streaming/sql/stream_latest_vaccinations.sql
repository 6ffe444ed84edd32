SELECT
    location_key,
    date,
    received_at,
    cumulative_persons_vaccinated,
    count(*) OVER (PARTITION BY location_key) AS reports
FROM vaccinations
WHERE date IS NOT NULL AND location_key IS NOT NULL AND cumulative_persons_vaccinated IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY location_key
    ORDER BY date DESC, received_at DESC, cumulative_persons_vaccinated DESC
) = 1
