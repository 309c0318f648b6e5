-- Every record of the scraper's files. A bad one has no load_date.
WITH lines AS (
    SELECT file_path, regexp_extract(file_path, '[^/]*$') AS file_name,
           regexp_split_to_array(body, '\r?\n')[2:] AS all_lines,
           generate_subscripts(all_lines, 1)::INTEGER AS line_idx, unnest(all_lines) AS line
    FROM observation_files
    WHERE file_name LIKE 'fundamental%.csv'
),
split AS (
    SELECT *, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1) AS raw,
           list_transform(raw, lambda field: nullif(
               CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, ''
           )) AS fields
    FROM lines
    WHERE line <> ''
)
SELECT file_path, file_name, line_idx, line, raw, fields[1] AS ticker, fields[2] AS date_label,
       fields[3] AS shares_outstanding,
       CASE WHEN len(raw) = 4 AND array_to_string(raw, ',') = line AND regexp_full_match(
                fields[4], '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
            THEN TRY_CAST(fields[4] AS TIMESTAMP) END AS load_date
FROM split
