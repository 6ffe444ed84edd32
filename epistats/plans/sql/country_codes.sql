SELECT iso2, regexp_replace(iso3, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS country_code
FROM iso_codes
