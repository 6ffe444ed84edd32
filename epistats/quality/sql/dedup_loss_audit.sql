-- uses: filled_records
WITH judged AS (
    SELECT fetched_at, indicator, CASE
        WHEN row_number() OVER slot = 1 THEN 'kept'
        WHEN first_value(country) OVER slot <> country THEN 'country'
        WHEN first_value(indicator) OVER slot <> indicator THEN 'indicator'
        ELSE 'repeat'
    END AS fate
    FROM filled_records
    WINDOW slot AS (PARTITION BY fetched_at, country_code, date ORDER BY file_id, pos)
)
SELECT
    fetched_at,
    indicator,
    count(*) AS records,
    count(*) FILTER (fate = 'kept') AS kept,
    count(*) FILTER (fate = 'country') AS lost_to_country,
    count(*) FILTER (fate = 'indicator') AS lost_to_indicator,
    count(*) FILTER (fate = 'repeat') AS repeats
FROM judged
GROUP BY ALL
