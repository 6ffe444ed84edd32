-- uses: prefix_totals
SELECT * EXCLUDE (prefix) FROM prefix_totals
