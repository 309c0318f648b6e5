SELECT file_path, line_idx, line,
       CASE WHEN load_date IS NOT NULL THEN NULL
            WHEN array_to_string(raw, ',') IS DISTINCT FROM line THEN 'bad_quoting'
            WHEN len(raw) <> 4 THEN 'wrong_field_count'
            WHEN raw[4] = 'LoadDate' THEN 'repeated_header'
            ELSE 'bad_time' END AS fault
FROM observation_records
