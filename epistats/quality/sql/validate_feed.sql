-- uses: scan_json_feed, dated_records, feed_documents
SELECT file_id, NULL::INTEGER AS pos, 'unreadable_file' AS reason
FROM rates_files ANTI JOIN feed_documents USING (file_id)
UNION ALL
SELECT file_id, pos, 'bad_week' FROM scan_json_feed ANTI JOIN dated_records USING (file_id, pos)
UNION ALL
SELECT file_id, pos, 'no_code' FROM scan_json_feed
WHERE regexp_full_match(coalesce(country_code, ''), '[\t-\r\x85\pZ]*')
UNION ALL
SELECT file_id, pos, 'bad_indicator' FROM scan_json_feed
WHERE coalesce(indicator, '') NOT IN ('cases', 'deaths')
UNION ALL
SELECT file_id, pos, 'no_count' FROM scan_json_feed WHERE weekly_count + cumulative_count IS NULL
UNION ALL
SELECT file_id, pos, 'negative_count' FROM scan_json_feed
WHERE least(weekly_count, cumulative_count) < 0
UNION ALL
SELECT file_id, pos, 'fractional_count' FROM scan_json_feed
WHERE weekly_count <> trunc(weekly_count) OR cumulative_count <> trunc(cumulative_count)
