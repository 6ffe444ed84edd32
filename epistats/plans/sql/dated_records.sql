-- uses: scan_json_feed
SELECT *, TRY(make_date(year_week[1:4]::INTEGER, 1, 1) + 7 * year_week[6:]::INTEGER) AS date
FROM scan_json_feed
WHERE regexp_full_match(year_week, '[12][0-9]{3}-[0-9]{1,2}')
