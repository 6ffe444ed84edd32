-- uses: stored_rates
SELECT
    * EXCLUDE (date, updated_at),
    strftime(date, '%Y-%m-%d') AS date_text,
    strftime(updated_at, '%Y-%m-%d %H:%M:%S.%f') AS updated_at_text,
    year(date)::INTEGER AS year
FROM stored_rates
