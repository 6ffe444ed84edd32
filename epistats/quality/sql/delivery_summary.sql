-- uses: feed_documents, scan_json_feed, dated_records
WITH landed AS (
    SELECT
        f.fetched_at,
        count(*) AS files,
        count(*) FILTER (EXISTS (
            FROM rates_files e
            WHERE e.body = f.body AND (e.fetched_at, e.file_id) < (f.fetched_at, f.file_id)
        )) AS repeated_files,
        count(*) - count(d.file_id) AS unreadable_files
    FROM rates_files f LEFT JOIN feed_documents d ON d.file_id = f.file_id
    GROUP BY ALL
), records AS (
    SELECT
        r.fetched_at,
        d.date,
        regexp_replace(r.country_code, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS code
    FROM scan_json_feed r LEFT JOIN dated_records d USING (file_id, pos)
)
SELECT
    l.*,
    count(r.fetched_at) AS records,
    count(date) AS dated_records,
    count(DISTINCT nullif(code, '')) AS countries,
    min(date) AS first_week,
    max(date) AS last_week
FROM landed l LEFT JOIN records r ON r.fetched_at = l.fetched_at
GROUP BY ALL
