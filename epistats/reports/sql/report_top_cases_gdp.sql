-- uses: build_global_table
SELECT
    max(cumulative_count) AS cumulative_count,
    country,
    'GDP ($ per capita)' AS gdp_label,
    max(gpd_per_capita) AS gpd_per_capita
FROM build_global_table
WHERE indicator = 'cases' AND country <> 'EU/EEA (total)'
GROUP BY country
ORDER BY 1 DESC, country
LIMIT 10
