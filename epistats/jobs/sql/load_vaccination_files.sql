WITH documents AS (
    SELECT file_id, list_filter(
        regexp_split_to_array(ltrim(body, chr(65279)), '\r?\n'), lambda line: line <> ''
    ) AS lines
    FROM vaccination_files
), lines AS (
    SELECT file_id, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line FROM documents
), split AS (
    SELECT file_id, line_no, list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda field: if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
    ) AS fields
    FROM lines
), named AS (
    SELECT
        l.file_id,
        l.fields[list_position(h.fields, 'date')] AS day,
        l.fields[list_position(h.fields, 'location_key')] AS location_key,
        list_transform(
            l.fields, lambda f: TRY_CAST(regexp_extract(f, '^(-?[0-9]+)(\.[0-9]+)?$', 1) AS BIGINT)
        ) AS numbers,
        h.fields AS header
    FROM split l JOIN split h ON h.file_id = l.file_id AND h.line_no = 1
    WHERE l.line_no > 1 AND len(l.fields) = len(h.fields)
)
SELECT
    file_id,
    if(regexp_full_match(day, '[0-9]{4}-[0-9]{2}-[0-9]{2}'), TRY_CAST(day AS DATE), NULL) AS date,
    nullif(location_key, '') AS location_key,
    numbers[list_position(header, 'new_persons_vaccinated')] AS new_persons_vaccinated,
    numbers[list_position(header, 'cumulative_persons_vaccinated')]
        AS cumulative_persons_vaccinated,
    numbers[list_position(header, 'new_persons_fully_vaccinated')] AS new_persons_fully_vaccinated,
    numbers[list_position(header, 'cumulative_persons_fully_vaccinated')]
        AS cumulative_persons_fully_vaccinated,
    numbers[list_position(header, 'new_vaccine_doses_administered')]
        AS new_vaccine_doses_administered,
    numbers[list_position(header, 'cumulative_vaccine_doses_administered')]
        AS cumulative_vaccine_doses_administered
FROM named
