-- uses: feed_documents
WITH objects AS (
    SELECT
        file_id, fetched_at, generate_subscripts(objects, 1) - 1 AS pos, unnest(objects) AS record
    FROM feed_documents
), parsed AS (
    SELECT *, list_transform(
        json_extract(record, ['population', 'weekly_count', 'cumulative_count', 'rate_14_day']),
        lambda v: CASE
            WHEN regexp_full_match(v::VARCHAR, '-?[0-9].*|"-?[0-9]+(\.[0-9]+)?"')
            THEN TRY_CAST(v ->> '$' AS DOUBLE)
        END
    ) AS numbers
    FROM objects
)
SELECT
    file_id,
    fetched_at,
    pos::INTEGER AS pos,
    record ->> 'country' AS country,
    record ->> 'country_code' AS country_code,
    record ->> 'continent' AS continent,
    TRY_CAST(trunc(numbers[1]) AS BIGINT) AS population,
    record ->> 'indicator' AS indicator,
    record ->> 'year_week' AS year_week,
    record ->> 'source' AS source,
    record ->> 'note' AS note,
    numbers[2] AS weekly_count,
    numbers[3] AS cumulative_count,
    numbers[4] AS rate_14_day
FROM parsed
