-- uses: stripped_rates
SELECT *
FROM stripped_rates
WHERE indicator IN ('cases', 'deaths') AND country_code <> ''
QUALIFY row_number() OVER (PARTITION BY country_code, indicator, date ORDER BY row_id) = 1
