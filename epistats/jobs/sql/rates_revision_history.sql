-- uses: coded_records
WITH delivered AS (
    SELECT * FROM coded_records
    QUALIFY row_number() OVER (
        PARTITION BY fetched_at, country_code, indicator, date ORDER BY file_id, pos
    ) = 1
), opened AS (
    SELECT * FROM delivered
    WINDOW figure AS (PARTITION BY country_code, indicator, date ORDER BY fetched_at)
    QUALIFY row_number() OVER figure = 1
        OR weekly_count IS DISTINCT FROM lag(weekly_count) OVER figure
        OR cumulative_count IS DISTINCT FROM lag(cumulative_count) OVER figure
)
SELECT
    country_code,
    indicator,
    date,
    (row_number() OVER figure)::INTEGER AS version,
    weekly_count,
    cumulative_count,
    fetched_at AS valid_from,
    lead(fetched_at) OVER figure AS valid_to
FROM opened
WINDOW figure AS (PARTITION BY country_code, indicator, date ORDER BY fetched_at)
