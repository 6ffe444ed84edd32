-- uses: build_global_table
SELECT max(date) AS closest_date, max(cumulative_count) AS cumulative_count, country
FROM build_global_table
WHERE indicator = 'cases' AND date <= '2020-07-31' AND country <> 'EU/EEA (total)'
GROUP BY country
ORDER BY 2 DESC, country
LIMIT 1
