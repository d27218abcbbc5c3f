SELECT *
FROM (
    SELECT file_id, row_no, school_id, academic_year, adm_no, unnest(days) AS mark_date, unnest(texts) AS mark
    FROM grid_records
)
WHERE mark_date IS NOT NULL AND mark IS NOT NULL
