SELECT * EXCLUDE (record),
    list_transform(
        regexp_extract_all(',' || record, ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda field: CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
    ) AS cells
FROM (
    SELECT file_id, school_id, as_text(academic_year) AS academic_year, as_text(file_kind) AS file_kind,
        as_text(file_name) AS file_name, unnest(found) AS record, generate_subscripts(found, 1) AS row_no
    FROM (SELECT *, regexp_extract_all(ltrim(csv_text, chr(65279)), '(?:"[^"]*"|[^"\r\n])+') AS found FROM csv_files)
)
