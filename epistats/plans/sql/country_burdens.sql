-- uses: stripped_rates, first_profiles
SELECT *
FROM (
    SELECT country, max(cumulative_count::HUGEINT * 100000 / population) AS burden
    FROM stripped_rates
    WHERE indicator = 'cases' AND population > 0 AND country NOT IN ('', 'EU/EEA (total)')
    GROUP BY country
)
JOIN first_profiles USING (country)
