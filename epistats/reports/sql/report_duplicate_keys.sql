-- uses: build_global_table
SELECT date, indicator, country_code, count(*) AS count
FROM build_global_table
GROUP BY ALL
HAVING count(*) > 1
