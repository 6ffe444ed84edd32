-- uses: weekly_series, weekly_cases
SELECT
    country_code,
    date,
    c.weekly_count AS weekly_cases,
    d.weekly_count AS weekly_deaths,
    c.cumulative_count AS cumulative_cases,
    d.cumulative_count AS cumulative_deaths,
    if(c.cumulative_count > 0, 100 * d.cumulative_count / c.cumulative_count, NULL) AS fatality_pct
FROM weekly_cases c
FULL JOIN (FROM weekly_series WHERE indicator = 'deaths') d USING (country_code, date)
