SELECT
    country,
    date,
    indicator,
    if(country IS NULL OR date IS NULL OR indicator IS NULL, 'null_key', 'duplicate') AS violation,
    count(*) AS row_count,
    min(row_id) AS first_row_id
FROM rates_stored
GROUP BY country, date, indicator
HAVING violation = 'null_key' OR row_count > 1
