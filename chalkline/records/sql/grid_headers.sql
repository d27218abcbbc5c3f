SELECT file_id, school_id, academic_year, list_transform(cells, lambda x: stripped(x)) AS names,
    list_transform(cells, lambda x: as_dotted_date(stripped(x))) AS days
FROM file_records
WHERE file_kind = 'attendance' AND row_no = 1 AND list_contains(names, 'Students Number')
