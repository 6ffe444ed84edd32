-- uses: wide_matches
SELECT * EXCLUDE (priority) FROM wide_matches
