-- uses: build_global_table
SELECT max(date) AS closest_date, max(cumulative_count) AS cumulative_count, country
FROM build_global_table
WHERE indicator = 'cases' AND date <= '2020-07-31'
GROUP BY country
ORDER BY 2, country NULLS LAST
LIMIT 10
