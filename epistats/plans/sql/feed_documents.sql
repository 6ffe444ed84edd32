-- The landed files whose body is an array of objects.
SELECT file_id, fetched_at, objects
FROM (
    SELECT *, TRY(json_extract(body, '$[*]')) AS objects
    FROM rates_files
    WHERE TRY(json_type(body)) = 'ARRAY'
)
WHERE len(list_filter(objects, lambda o: o IS NULL OR json_type(o) <> 'OBJECT')) = 0
