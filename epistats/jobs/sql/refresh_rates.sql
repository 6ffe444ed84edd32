-- uses: delivered_rows, stored_rates
SELECT * FROM delivered_rows
UNION ALL
SELECT s.* EXCLUDE (row_id)
FROM stored_rates s ANTI JOIN delivered_rows USING (country_code, date, indicator)
