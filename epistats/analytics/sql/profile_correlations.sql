-- uses: country_burdens
SELECT
    measure,
    count(value) AS countries,
    if(count(value) >= 3, nullif(corr(value, burden), 'NaN'), NULL) AS correlation
FROM (FROM country_burdens UNION ALL BY NAME SELECT NULL AS burden)
UNPIVOT INCLUDE NULLS (
    value FOR measure IN (COLUMNS(* EXCLUDE (country, burden, profile_id, region, population)))
)
GROUP BY measure
