-- uses: dated_records, national_reports
SELECT
    file_id, pos, n.country_code, n.date, weekly_count,
    location_key, new_vaccine_doses_administered, received_at
FROM dated_records r
JOIN national_reports n
    ON n.date = r.date
    AND n.country_code
        = regexp_replace(r.country_code, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
WHERE indicator = 'cases'
