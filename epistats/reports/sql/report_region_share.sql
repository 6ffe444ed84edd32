-- uses: build_global_table
SELECT
    sum(cumulative_count) / nullif(sum(population), 0) * 100 AS population_density,
    indicator,
    region
FROM build_global_table
WHERE indicator = 'cases' AND date <= '2020-07-31'
GROUP BY ALL
ORDER BY population_density DESC NULLS FIRST, region NULLS LAST
