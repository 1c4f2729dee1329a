-- dictionary_records: the records of the delivered CSV files, cut up by regular expressions.
csv_lines AS (
    SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1)::BIGINT AS record_no
    FROM (
        SELECT file_id, regexp_extract_all(decode(content), '(?:"[^"]*"|[^"\r\n])+') AS lines
        FROM source_files WHERE ends_with(path, '.csv')
    )
), csv_fields AS (
    SELECT file_id, record_no, list_transform(
        regexp_extract_all(line || ',,,', '((?:"[^"]*"|[^",])*),', 1),
        lambda field: if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
    ) AS fields
    FROM csv_lines
), dictionary_records AS (
    SELECT file_id, record_no, fields[1] AS word, fields[2] AS pos, fields[3] AS definition
    FROM csv_fields
)
