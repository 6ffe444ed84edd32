-- uses: stripped_rates, first_profiles
WITH latest AS (
    SELECT * FROM stripped_rates
    WHERE indicator = 'cases' AND date <= '2020-07-31' AND population > 0
        AND country NOT IN ('', 'EU/EEA (total)')
    QUALIFY row_number() OVER (PARTITION BY country ORDER BY date DESC, row_id) = 1
)
SELECT
    region,
    count(*) AS countries,
    sum(l.cumulative_count)::BIGINT AS cumulative_count,
    sum(l.population)::BIGINT AS population,
    100 * sum(l.cumulative_count) / sum(l.population) AS share_pct
FROM latest l LEFT JOIN first_profiles USING (country)
GROUP BY region
