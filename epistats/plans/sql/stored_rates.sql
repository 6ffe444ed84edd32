SELECT * REPLACE (nullif(rate_14_day, 'NaN') AS rate_14_day) FROM rates_stored
