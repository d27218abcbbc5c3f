SELECT * REPLACE (
        as_integer(class_no) AS class_no, as_integer(grade_id) AS grade_id, upper(gender) AS gender, as_date(dob) AS dob
    ),
    dob AS dob_text
FROM (SELECT sheet_id, row_no, school_id, as_text(COLUMNS(* EXCLUDE (sheet_id, row_no, school_id))) FROM roster_rows)
JOIN year_labels USING (academic_year)
WHERE adm_no IS NOT NULL
