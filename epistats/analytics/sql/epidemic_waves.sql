-- uses: weekly_cases
WITH marked AS (
    SELECT
        *,
        (population > 0 AND weekly_count::HUGEINT * 100000 >= 50 * population::HUGEINT) IS TRUE
            AS high,
        date - lag(date) OVER (PARTITION BY country_code ORDER BY date) > 8 AS after_gap
    FROM weekly_cases
), numbered AS (
    SELECT *, count(*) FILTER (NOT high OR after_gap) OVER (
        PARTITION BY country_code ORDER BY date
    ) AS run
    FROM marked
)
SELECT
    country_code,
    (row_number() OVER (PARTITION BY country_code ORDER BY run))::INTEGER AS wave_no,
    min(date) AS start_date,
    max(date) AS end_date,
    count(*)::INTEGER AS weeks,
    sum(weekly_count)::BIGINT AS total_cases,
    max(weekly_count) AS peak_count,
    first(date ORDER BY weekly_count DESC, date) AS peak_date
FROM numbered
WHERE high
GROUP BY country_code, run
HAVING count(*) >= 3
