-- uses: feed_documents
WITH objects AS (
    SELECT fetched_at, file_id, unnest(objects) AS record FROM feed_documents
), fields AS (
    SELECT
        fetched_at,
        file_id,
        unnest(json_keys(record)) AS field,
        unnest(json_type(record, '$.*')) AS kind
    FROM objects
), counted AS (
    SELECT
        fetched_at,
        field,
        CASE
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN kind = 'VARCHAR' THEN 'string'
            ELSE lower(kind)
        END AS json_type,
        count(*) AS records,
        count(DISTINCT file_id) AS files
    FROM fields
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY field, json_type ORDER BY fetched_at) = 1 AS is_new
FROM counted
