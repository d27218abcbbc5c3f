SELECT *
FROM (
    SELECT sheet_id, row_no, school_id, as_text(COLUMNS(* EXCLUDE (sheet_id, row_no, school_id)))
    FROM fee_sheet_rows
    QUALIFY row_number() OVER (PARTITION BY sheet_id ORDER BY row_no DESC) > 7
)
JOIN year_labels USING (academic_year)
WHERE adm_no IS NOT NULL AND student_name IS NOT NULL
