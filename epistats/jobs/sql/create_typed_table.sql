-- uses: stored_rates
SELECT * EXCLUDE (row_id, updated_at) REPLACE (
    weekly_count::INTEGER AS weekly_count, cumulative_count::INTEGER AS cumulative_count
)
FROM stored_rates
WHERE country IS NOT NULL
    AND indicator IS NOT NULL
    AND greatest(length(country), length(continent)) <= 100
    AND coalesce(length(country_code), 0) <= 3
    AND greatest(length(indicator), length(year_week), length(source), length(note)) <= 50
    AND TRY_CAST(weekly_count AS INTEGER) IS NOT NULL
    AND TRY_CAST(cumulative_count AS INTEGER) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY country, date, indicator ORDER BY row_id) = 1
