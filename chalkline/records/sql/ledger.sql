SELECT * FROM fee_lines
QUALIFY row_number() OVER (
    PARTITION BY school_id, academic_year_id, adm_no ORDER BY class_no, student_name, sheet_id, row_no
) = 1
