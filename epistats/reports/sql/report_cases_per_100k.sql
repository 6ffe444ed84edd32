-- uses: weekly_cases
WITH latest AS (
    SELECT
        country_code, date, cumulative_count, population, rate_14_day,
        cumulative_count::HUGEINT * 100000 / population AS cases_per_100k
    FROM weekly_cases
    WHERE date <= '2020-07-31' AND population > 0
    QUALIFY date = max(date) OVER (PARTITION BY country_code)
)
SELECT *, rank() OVER (ORDER BY cases_per_100k DESC) AS case_rank FROM latest
